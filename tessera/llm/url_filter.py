"""URL filtering by host rules and by a weighted vocabulary matched with an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

HOST_END = re.compile(r"[/?#]|$")
#: Parts of words that mark an unwanted address by themselves, as in "pornhub" or "onlinecasino".
STEMS = tuple("blowjob bukkake camgirl camsex casino cumshot fleshlight gangbang hardcoresex hentai kasino porn redtube sexcam sexchat sexshop sexvideo sportsbook sportwetten viagra warez xhamster xnxx xvideo youporn порно казино".split())
#: Whole words that do so; like all whole words below, also with a plural ending and in compounds of listed words.
STRICT_TERMS = tuple("anal apuestas bdsm bordell bordello cialis dildo erotik erotika erotique erotic erotica erotico erotismo fetish fetisch fick ficken fuck fucking gokkast incest jailbait kamagra keygen levitra masturbation milf nsfw nutte orgy porno prostituta pussy putas scommesse sexo sexe shemale slut slotmachine striptease tramadol vibrator whore xxx xanax секс".split())
#: Whole words that do so in a host name; in the rest of an address they weigh as little as soft ones.
HOST_TERMS = tuple("adult adulte adulto bet bingo erwachsene gambling jackpot nude naked poker roulette sex sexy sesso seks slot torrent wetten".split())
#: Words that mark an unwanted address only together with other ones.
SOFT_TERMS = tuple(
    "amateur hooker lolita voyeur babe baccarat blackjack bonus boob busty cheat crack dating escort free gratis hack kredit lender loan lottery lotto mature meds nulled payday pharmacy pill "
    "promo replica steroid teen tit viral wager "
    "billig geil gewinn gluck nackt partnersuche spielautomat apotheke gagner gratuit nue pari rencontre barato citas ganar desnuda farmacia prestamo tragamonedas nuda incontri prestito vincere aposta emprestimo gratuito gokken lening naakt бесплатно ставки".split()
)
#: Words that fill up compounds and have no weight.
FILLERS = tuple("a and best big cheap club for hub live my now of on online prize pro site the top tube video web win world x".split())
#: Words of teaching, care and reports; each takes one from the weight of host terms, and none from that of soft ones.
EXCUSES = tuple("addiction advice care clinic college counselling education health help history learning library literacy museum news prevention rehab research school science statistics university".split())
#: Rules of this corpus: whether to allow or block, and the beginning of the address.
CORPUS_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def address(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host, A-Z lower-cased, and path of a URL column; both are empty without ``://`` and for a null URL."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(rules: Iterable[tuple[str, str]], host: F.Column, path: F.Column) -> F.Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path begins ``path``, as (verdict, rule)."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + domain)) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def term_weights(strict: Iterable[str], soft: Iterable[str], distinct: int, stems: Iterable[str] = STEMS, hosts: Iterable[str] = HOST_TERMS):
    """Pandas UDF: summed weight of the distinct terms in a URL; a strict term weighs as much as ``distinct`` soft ones.

    Stems count anywhere. Other terms count as whole words or in a word made of listed ones only,
    so "bet" is found in "freebets" but not in "better".
    """
    weights = dict.fromkeys(FILLERS, 0) | dict.fromkeys(EXCUSES, -1) | dict.fromkeys((*soft, *hosts), 1) | dict.fromkeys((*strict, *stems), distinct)
    stems, hosts = frozenset(stems), frozenset(hosts)

    @F.pandas_udf("int")
    def weigh(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            for form in (term, term + "s", term + "es"):
                if form == term or form not in weights and weights[term]:
                    automaton.add_word(form, (len(form), term))
        automaton.make_automaton()

        def one(url: str | None) -> int:
            text = f" {unquote(url or '').lower()} "
            scheme = text.find("://") + 3
            host_end = HOST_END.search(text, scheme).start() if scheme > 2 else 0
            found, reached = set(), {}
            for end, (size, term) in automaton.iter(text):
                start, end = end + 1 - size, end + 1
                if term in stems:
                    found.add((term, False))
                before = frozenset() if not text[start - 1].isalpha() else reached.get(start)
                if before is not None:
                    terms = before | {(term, start < host_end)}
                    if not text[end].isalpha():
                        found |= terms
                    elif len(terms) >= len(reached.get(end, ())):
                        reached[end] = terms
            sure = {t for t, _ in found if weights[t] == distinct}
            named = {t for t, in_host in found if in_host and t in hosts}
            rest = [weights[t] for t in {t for t, _ in found} - sure - named]
            return len(sure) * distinct + max(0, len(named) * distinct - rest.count(-1)) + rest.count(1)

        for batch in urls:
            yield batch.map(one).astype("int32")

    return weigh


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = (), strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS, distinct: int = 2) -> DataFrame:
    """``row`` (all columns of ``pages``), ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    The longest fitting rule decides. Without one, an address is blocked for one strict term, one
    host term in its host that no word of teaching or care explains, or ``distinct`` different soft ones. A null or malformed URL fits no rule and holds the terms of
    its whole text, so null is allowed. Repeated rows get the same verdict.
    """
    host, path = address("row.url")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"))
    rows = rows.select("row", host.alias("host"), path.alias("path"), term_weights(strict, soft, distinct)("row.url").alias("weight"))
    rows = rows.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")) if rules else F.lit(None).cast("struct<verdict:string,rule:string>"))
    listed = F.when(F.col("weight") >= distinct, "block").otherwise("allow")
    return rows.select("row", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", listed).alias("verdict"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL under the corpus rules and the vocabulary."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), CORPUS_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
