"""Allow and block rules for page addresses, found by their rarest word.

A rule names a host, which covers its subdomains, and the start of a path.
Thousands of rules cannot each be tried on each address.  Every rule is filed
under one literal word that each fitting address must contain; of the words it
has, the one that is rarest in the addresses is taken.  An address looks up
its own words and tries the regular expressions of just the rules it finds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RESULT = "page_id long, host string, path string, rule string, verdict string"


class Rule(NamedTuple):
    verdict: str
    #: A host and the start of a path, as ``example.org/news/``.
    pattern: str


#: Rules for the crawl: whole top-level domains, and language sections taken out.
CRAWL_RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
               Rule("allow", "com/fr/"), Rule("block", "com/de/"))

_WORD = re.compile(r"[^./?#]+")
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = {c: c + 32 for c in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host of an address with A-Z lower-cased, and its path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def required_words(pattern: str) -> set[str]:
    """Words that every address which fits the rule contains whole."""
    host, slash, path = pattern.partition("/")
    whole, _, _ = path.rpartition("/")  # what follows the last slash can go on
    return {*_WORD.findall(host), *_WORD.findall(whole)}


def rule_expression(pattern: str) -> re.Pattern[str]:
    """Matches ``host + path`` of the addresses that a rule fits."""
    host, slash, path = pattern.partition("/")
    return re.compile(rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", re.DOTALL)


def _count_words(batches: Iterator[pa.RecordBatch], words: frozenset[str]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for url in batch["url"].to_pylist():
            seen.update(words.intersection(_WORD.findall("".join(host_and_path(url)))))
    yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def rule_index(urls: DataFrame, rules: Iterable[Rule]) -> dict[str, list[tuple[Rule, re.Pattern[str]]]]:
    """Rules by the word of theirs that fewest addresses contain.

    Only words of rules are counted, so the counts are never more than the rules have words.
    """
    rules = list(rules)
    words = frozenset(w for r in rules for w in required_words(r.pattern))
    counts = urls.select("url").mapInArrow(lambda b: _count_words(b, words), "word string, n long")
    n = {r["word"]: r["n"] for r in counts.groupBy("word").agg({"n": "sum"}).toDF("word", "n").collect()}
    index: dict[str, list[tuple[Rule, re.Pattern[str]]]] = {}
    for rule in rules:
        word = min(required_words(rule.pattern), key=lambda w: (n.get(w, 0), w))
        index.setdefault(word, []).append((rule, rule_expression(rule.pattern)))
    return index


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``pages`` needs ``page_id`` and ``url``; other columns are not read.  The
    longest fitting rule decides; of equally long ones, the first by name.
    Where none fits, ``rule`` is null and the verdict is ``default``; so it is
    for missing and malformed addresses.
    """
    index = rule_index(pages, rules)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch["url"].to_pylist():
                host, path = host_and_path(url)
                found = [rule for word in set(_WORD.findall(host + path)) if word in index
                         for rule, expression in index[word] if expression.match(host + path)]
                best = min(found, key=lambda r: (-len(r.pattern), r.pattern, r.verdict), default=None)
                rows.append((host, path, best and best.pattern, best.verdict if best else default))
            columns = [pa.array([r[i] for r in rows], pa.string()) for i in range(4)]
            yield pa.record_batch([batch["page_id"], *columns], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judged, RESULT)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl's rules applied to the address of every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), CRAWL_RULES)


#: The same verdicts by trying each rule on each address.
PAGE_VERDICTS = r"""
with p as (select page_id,
                  translate(regexp_extract(coalesce(url, ''), '(?s)://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
                  regexp_extract(coalesce(url, ''), '(?s)://[^/?#]*([^?#]*)', 1) as path from pages),
r(verdict, host, path) as (values ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
                                  ('allow', 'com', '/fr/'), ('block', 'com', '/de/'))
select page_id, any_value(p.host) as host, any_value(p.path) as path,
       arg_max(r.host || r.path, length(r.host || r.path)) as rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') as verdict
from p left join r on (p.host = r.host or ends_with(p.host, '.' || r.host)) and starts_with(p.path, r.path)
group by page_id
"""
