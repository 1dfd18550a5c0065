"""Allow and block rules for URLs, looked up by their rarest word."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import ship_package

TOKEN = "[A-Za-z0-9]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """``pattern`` is a host, which stands for its subdomains too, and the start of a path; ``*`` stands for any text."""

    pattern: str
    verdict: str

    def regex(self) -> str:
        host, _, path = self.pattern.partition("/")
        return rf"(?:[^/]*\.)?{_wild(host, '[^/]*')}/{_wild(path, '.*')}"

    def tokens(self) -> set[str]:
        """Words that every URL with this pattern holds as whole words."""
        return {m[0] for m in re.finditer(TOKEN, self.pattern) if self.pattern[m.start() - 1 : m.start()] != "*" and self.pattern[m.end() :][:1] not in ("", "*")}


def _wild(part: str, any_text: str) -> str:
    return any_text.join(map(re.escape, part.split("*")))


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both are empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    site = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = site.partition("/")
    return (host.translate(_LOWER), slash + path) if found else ("", "")


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], patterns: Sequence[UrlRule] = (), url: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with one more column, ``judged``: host, path, rule, pattern and verdict of the URL.

    Of the ``rules`` that fit, the longest decides and is named in ``rule``.
    Without one, the longest fitting one of ``patterns`` decides and is named
    in ``pattern``; without that the verdict is ``default``. Of equally long
    ones the first listed wins. Null URLs and those without ``://`` have an
    empty host and path, which no rule fits. A column named ``judged`` is
    replaced.

    Each rule is filed under that one of its words which the fewest URLs
    hold. A URL's words fetch the rules filed under them, and only their
    regular expressions run. Rules are few against the URLs: the caller's
    list goes to every task.
    """
    spark = pages.sparkSession
    ship_package(spark)
    listed = [(rule, group) for group, some in enumerate((rules, patterns)) for rule in some]
    counted = {}
    if words := {word.lower() for rule, _ in listed for word in rule.tokens()}:
        found = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(f"({TOKEN})"))))
        wanted = spark.createDataFrame([(w,) for w in sorted(words)], "word string")
        counted = dict(pages.select(found.alias("word")).join(F.broadcast(wanted), "word").groupBy("word").count().collect())
    filed = defaultdict(list)
    for at, (rule, group) in enumerate(listed):
        rarest = min(rule.tokens(), key=lambda w: (counted.get(w.lower(), 0), w), default=None)
        filed[rarest].append((group, -len(rule.pattern), at, rule.regex(), rule))
    filed = dict(filed)

    @F.pandas_udf("host string, path string, rule string, pattern string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        judged = []
        for text in urls:
            host, path = split_url(text)
            tried = [c for word in {None, *re.findall(TOKEN, host + path)} for c in filed.get(word, ())]
            best = next((c for c in sorted(tried) if re.match(c[3], host + path, re.DOTALL)), None)
            names = [best[4].pattern if best and best[0] == group else None for group in (0, 1)]
            judged.append((host, path, *names, best[4].verdict if best else default))
        return pd.DataFrame(judged, columns=["host", "path", "rule", "pattern", "verdict"])

    return pages.withColumn("judged", judge(F.col(url)))
