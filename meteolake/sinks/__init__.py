"""Writers: Bronze hour files, current-weather snapshots and the Silver table."""
