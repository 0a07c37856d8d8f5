"""Fetch forecasts and current weather from the weather API, in parallel, one request per name.

Names are spread over tasks, each task opens one HTTP session and issues its names'
requests in turn, so concurrency is the number of partitions. Every outcome becomes a
response row: HTTP errors keep their status and body, transport errors a null status
and the error class. The API key is sent but never stored: no URL and no key enters a
row or a log line.

Fetching is an action with side effects, so callers materialise the responses once
(checkpoint or write them) before anything branches from them; a lazy plan would fetch
again for every action and every retried task.

The transport is injectable: a callable ``(url, params, timeout) -> (status, body)``
that raises on transport errors. Replaying recorded bodies or testing offline needs no
server.
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import urllib.parse
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

API_BASE = "https://api.openweathermap.org/data/2.5"
FORECAST_PATH = "/forecast"
CURRENT_PATH = "/weather"
UNITS = "metric"
TIMEOUT_SECONDS = 10.0

FETCH_SCHEMA = ("request_id bigint, city_pos bigint, city_name string, "
                "fetched_at timestamp, status int, body string, error string")

Transport = Callable[[str, dict, float], tuple[int, str]]


class HttpSession:
    """GET requests over one kept connection per host; HTTP errors come back as (status, body).

    A connection that the server has closed in the meantime is opened again, once per request.
    """

    def __init__(self):
        self._open: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __call__(self, url: str, params: dict, timeout: float) -> tuple[int, str]:
        parts = urllib.parse.urlsplit(url)
        host = parts.scheme, parts.netloc
        kept = host in self._open
        try:
            return self._get(host, parts.path, params, timeout)
        except (http.client.RemoteDisconnected, http.client.CannotSendRequest, ConnectionError):
            self._drop(host)
            if not kept:
                raise
            return self._get(host, parts.path, params, timeout)
        except Exception:
            self._drop(host)
            raise

    def _get(self, host: tuple[str, str], path: str, params: dict, timeout: float) -> tuple[int, str]:
        if host not in self._open:
            kind = http.client.HTTPSConnection if host[0] == "https" else http.client.HTTPConnection
            self._open[host] = kind(host[1], timeout=timeout)
        connection = self._open[host]
        connection.request("GET", path + "?" + urllib.parse.urlencode(params))
        answer = connection.getresponse()
        return answer.status, answer.read().decode("utf-8", errors="replace")

    def _drop(self, host: tuple[str, str]) -> None:
        if host in self._open:
            self._open.pop(host).close()


def _fetcher(path: str, api_key: str, transport: Transport | None, base_url: str, timeout: float):
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = transport or HttpSession()
        for pdf in batches:
            out = []
            for request_id, pos, name in zip(pdf["request_id"], pdf["city_pos"], pdf["city_name"]):
                params = {"q": name, "appid": api_key, "units": UNITS}
                status, body, error = None, None, None
                try:
                    status, body = get(base_url + path, params, timeout)
                    if status is not None and status >= 400:
                        kind = "Client" if status < 500 else "Server"
                        error = f"HTTPError: {status} {kind} Error"
                except Exception as e:
                    error = type(e).__name__
                out.append((request_id, pos, name, dt.datetime.now(dt.timezone.utc),
                            status, body, error))
            yield pd.DataFrame(out, columns=["request_id", "city_pos", "city_name",
                                             "fetched_at", "status", "body", "error"])
    return fetch_partition


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch(names: DataFrame, path: str, api_key: str, transport: Transport | None = None,
          partitions: int | None = None, base_url: str = API_BASE,
          timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """One response row per ``(request_id, city_pos, city_name)`` row of ``names``.

    ``partitions`` bounds the number of concurrent requests; by default every core of the
    cluster fetches. ``response_id`` is a hash of the request and position, stable across
    retries.
    """
    partitions = partitions or names.sparkSession.sparkContext.defaultParallelism
    spread = names.select("request_id", "city_pos", "city_name").repartition(partitions)
    rows = spread.mapInPandas(_fetcher(path, api_key, transport, base_url, timeout),
                              FETCH_SCHEMA)
    return rows.select(F.xxhash64("request_id", "city_pos").alias("response_id"), "*")


def fetch_forecasts(names: DataFrame, api_key: str, **kwargs) -> DataFrame:
    """Five-day forecasts, one request per name. The date range is not sent."""
    return fetch(names, FORECAST_PATH, api_key, **kwargs)


def fetch_current(names: DataFrame, api_key: str, **kwargs) -> DataFrame:
    """Current weather, one request per name."""
    return fetch(names, CURRENT_PATH, api_key, **kwargs)
