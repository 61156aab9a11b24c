"""URLs allowed or blocked by policy rules and, where none fits, by mined rules.

A policy rule names a host, with its subdomains, and the beginning of a path.  The
verdicts it gives are labels: FP-growth mines the combinations of URL words that
go with a blocked URL.  Words that only say where a policy rule holds are left out,
or the mined rules would stretch it to places that it leaves open.  Rules are pruned
by support, confidence and the number of hosts they are seen on, and by simpler
rules that say as much.  Each is indexed by its rarest word, so a URL is held
against the few rules that one of its own words leads to.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKED = "verdict:block"


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to a slash, query or fragment, with A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def policy_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the `rules` (host, path, verdict) that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_words(host: Column, path: Column) -> Column:
    """The distinct words of a URL, without plain numbers."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), "[^\\p{L}\\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: ~w.rlike("^[0-9]*$")))


def scope_words(rules: list[tuple[str, str, str]]) -> list[str]:
    """The words of the `rules` that are no sign of a bad URL: those of hosts, and of paths that some rule allows."""
    named = "/".join(f"{host}/{path if verdict == 'allow' else ''}" for host, path, verdict in rules)
    return sorted(set(re.findall(r"[^\W_]+", named.lower())))


def fitting_rules(words: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Those of the mined `rules` (rarest word, all words) whose words are all among `words`."""
    index = defaultdict(list)
    for word, combined in rules:
        index[word].append(combined)
    if not index:
        return F.array().cast("array<array<string>>")
    lists = [x for word, found in sorted(index.items()) for x in (
        F.lit(word), F.array(*[F.array(*map(F.lit, combined)) for combined in found]))]
    by_word = F.flatten(F.filter(F.transform(words, lambda w: F.create_map(*lists)[w]), lambda r: r.isNotNull()))
    return F.filter(by_word, lambda rule: F.size(F.array_except(rule, words)) == 0)


def mine_block_rules(labelled: DataFrame, min_support: float, min_confidence: float, min_hosts: int) -> list[tuple[str, list[str]]]:
    """Mine word combinations that go with blocked URLs of at least `min_hosts` hosts from `labelled` (host, words, verdict).

    Returns each rule's rarest word and all its words.  The number of rules depends on the support and the
    words in a URL, not on the number of URLs.
    """
    items = labelled.select(F.when(F.col("verdict") == "block", F.array_append("words", F.lit(_BLOCKED)))
                            .otherwise(F.col("words")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    freq = {r["items"][0]: r["freq"] for r in model.freqItemsets.where(F.size("items") == 1).collect()}
    mined = model.associationRules.where(F.array_contains("consequent", _BLOCKED)).select("antecedent").collect()
    kept: list[frozenset[str]] = []
    for words in sorted((frozenset(r["antecedent"]) for r in mined), key=lambda w: (len(w), sorted(w))):
        if not any(simpler <= words for simpler in kept):
            kept.append(words)
    rules = [(min(words, key=lambda w: (freq[w], w)), sorted(words)) for words in kept]
    # A rule fits no more hosts than a simpler one, so none is lost by leaving out the longer ones first.
    seen = (labelled.where("verdict = 'block'").select("host", F.explode(fitting_rules(F.col("words"), rules)).alias("rule"))
            .distinct().groupBy("rule").count().where(F.col("count") >= min_hosts).collect())
    spread = {tuple(r["rule"]) for r in seen}
    return [rule for rule in rules if tuple(rule[1]) in spread]


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url",
                min_support: float = 0.002, min_confidence: float = 0.95, min_hosts: int = 3,
                labels: DataFrame | None = None) -> DataFrame:
    """Give every URL a verdict, by the policy `rules` (host, path, verdict) first and mined rules otherwise.

    Rules are mined from the URLs that the policy decides and from `labels`, a table of further URLs (in `url_col`) with a
    verdict (allow or block), such as those that reviewers judged.  Labels without a URL or verdict teach nothing.

    Returns the id, host, path, rule (the policy rule that fits, or null), verdict
    (allow or block) and matched (the words of the mined rule that blocks, or null),
    one row for each row of `pages`.

    A null URL, or one without `://`, has an empty host and path and is allowed, as
    is every URL that no rule fits.  Repeated rows are judged alike.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
              .withColumn("policy", policy_rule(F.col("host"), F.col("path"), rules))
              .withColumn("words", url_words(F.col("host"), F.col("path"))))
    minable = F.array_except(url_words(F.col("host"), F.col("path")), F.array(*map(F.lit, scope_words(rules))).cast("array<string>"))
    labelled = judged.where(F.col("policy").isNotNull()).select("host", minable.alias("words"), "policy.verdict")
    if labels is not None:
        known = labels.where(F.col(url_col).isNotNull() & F.col("verdict").isin("allow", "block")).select(
            host.alias("host"), path.alias("path"), "verdict")
        labelled = labelled.unionByName(known.select("host", minable.alias("words"), "verdict"))
    matched = F.get(fitting_rules(F.col("words"), mine_block_rules(labelled, min_support, min_confidence, min_hosts)), F.lit(0))
    return (judged.withColumn("matched", F.when(F.col("policy").isNull(), matched))
            .select(F.col("id").alias(id_col), "host", "path", "policy.rule", F.coalesce(
                "policy.verdict", F.when(F.col("matched").isNotNull(), "block").otherwise("allow")).alias("verdict"), "matched"))
