"""A small labelled table of addresses for the URL filter.

The addresses are made up from words that are typical of the names of gambling, pharmacy, adult,
loan, spam and advertising sites, and of ordinary ones. Top-level domains and subdomains are dealt
out alike to both kinds, and paths are empty, so that a model learns from the words alone. Ordinary
words also stand beside bad ones, as in the names of betting sites for a sport. Invented names are
clean, so that a name that says nothing is allowed.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

BAD = """casino casinos poker roulette jackpot slots slot betting bets bet sportsbet gambling lottery bingo
pills pill pharmacy viagra cialis meds steroids dietpills adult adults porn xxx sex escort escorts nude cams
hookup spam spammer spamlinks linkfarm payday loans fastcash getrich replica warez keygen cracked malware phishing
ads adserver adclick popads banners clicktrack tracker tracking""".split()
BAD_BESIDE = "best online top royal lucky free cheap buy win bonus hot live vip now 24 king deal super".split()
CLEAN = """news library school garden kitchen museum weather travel history science music city river forest
recipes books cinema theatre health hospital clinic pharmacology university college council football cycling
athletics trackandfield railway bakery farm farmers alphabet better essex sussex adulteducation addresses roads
linguistics software hardware physics biology economics poetry letters journal archive gazette zeitung schule
garten reisen wetter musik bibliothek stadt noticias escuela jardin cocina viajes historia ciudad musica
journaux ecole jardin cuisine voyage histoire ville musee bibliotheque banking insurance market winter window
cashmere exchange photos camera freedom cheddar""".split()
# Ordinary words that share runs of letters with bad ones.
CLEAN += """hillside windmill skills pillow billing villa spelling sextant middlesex basket cabinet tablet tibet
shadow headset meadows roadside loanword camping campus racetrack cracker trackside planner manners bingen
spamalot scorching pharmacist adulthood slovenia keyboard resort resorts spanish softball""".split()
CLEAN_BESIDE = "the my our open daily local north south old new free best online top live green blue world".split()
TOPS = "com org net info eu de fr es co.uk example.com example.org example.net".split()
SUBDOMAINS = ["", "", "www.", "blog.", "m."]


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """``url, blocked``: 5,540 addresses, 4,460 of them clean."""
    draw = random.Random(1)
    names = ["".join(draw.choice("bcdfghklmnprstvwz") + draw.choice("aeiou") + draw.choice(["", *"lnrst"])
                     for _ in range(draw.randint(2, 4))) for _ in range(100)]
    rows = []
    for words, beside, blocked in ((BAD, BAD_BESIDE + CLEAN, 1.0), (CLEAN + names, CLEAN_BESIDE, 0.0)):
        for word in words * 20:
            parts = [word, draw.choice(beside)][:draw.choice((1, 2, 2))]
            draw.shuffle(parts)
            host = draw.choice(SUBDOMAINS) + draw.choice(("-", "-", "")).join(parts) + "." + draw.choice(TOPS)
            rows.append((f"https://{host}/", blocked))
    return spark.createDataFrame(rows, "url string, blocked double")
