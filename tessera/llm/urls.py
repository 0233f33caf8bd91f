"""URL filter: a few rules by host and path, and a long list of blocked URLs.

Rules are plain expressions, the longest that fits decides. For all other URLs the list counts.
It holds whole URLs, and each is brought to one canonical form, as are those looked up. A blocked
Bloom filter of the list lets possible hits through; only these are shuffled to an exact
join, which removes the filter's false hits. The filter keeps each URL's bits in one block
of 256, so one small row answers a test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.rows import free_name
from tessera.sources.tables import written

#: Listed URLs for each block of 256 bits: about one false hit in a hundred.
URLS_PER_BLOCK = 21
#: Blocks at most, 8 MB, so that the filter can always be broadcast. From some 5 million URLs on, more
#: false hits reach the exact join.
MOST_BLOCKS = 1 << 18


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def plainly_escaped(text: Column) -> Column:
    """``text`` with escapes only where needed, in capitals: ``%7e`` becomes ``~``, ``%2f`` becomes ``%2F``."""

    def piece(after: Column) -> Column:
        code, rest = F.substring(after, 1, 2), F.substring(after, F.lit(3), F.length(after))
        char = F.char(F.conv(code, 16, 10).cast("long"))
        own = F.when(char.rlike(r"^[A-Za-z0-9._~-]$"), char).otherwise(F.concat(F.lit("%"), F.upper(code)))
        return F.when(code.rlike("^[0-9A-Fa-f]{2}$"), F.concat(own, rest)).otherwise(F.concat(F.lit("%"), after))

    parts = F.split(text, "%")
    decoded = F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), piece), ""))
    return F.when(text.contains("%"), decoded).otherwise(text)


def canonical_url(url: Column) -> Column:
    """One form for the spellings of a URL; null without ``://``.

    Left out are the scheme, a user's name, the default port, a final dot of the host, a slash at the path's end and what
    follows ``#``. The host is in lower case, escapes are as few as can be. The query stays.
    """
    host = F.regexp_replace(url_host(url), r"^.*@|\.?(?::(?:80|443)?)?$", "")
    path = F.regexp_replace(plainly_escaped(url_path(url)), "/+$", "")
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1)
    return F.when(url.contains("://"), F.concat(host, F.lit("/"), F.ltrim(path, F.lit("/")), plainly_escaped(query)))


def bits_of(key: Column) -> list[Column]:
    """One bit in each of the block's four words, from other bits of the hash than the block's number."""
    places = [F.shiftrightunsigned(F.xxhash64(key), at).bitwiseAND(F.lit(63)) for at in (20, 28, 36, 44)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), p.cast("int")) for p in places]


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of the one column of ``keys``: ``block, word0..word3``, at most ``blocks`` rows."""
    (name,) = keys.columns
    block = F.pmod(F.xxhash64(name), F.lit(blocks)).alias("block")
    bits = keys.select(block, *(b.alias(f"word{i}") for i, b in enumerate(bits_of(F.col(name)))))
    return bits.groupBy("block").agg(*(F.bit_or(f"word{i}").alias(f"word{i}") for i in range(4)))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host, then path) that fits: the host or a subdomain, and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own_host, _, own_path = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{own_host}") & path.startswith(f"/{own_path}")
        found = F.when(fits, rule).otherwise(found)
    return found


def judge_urls(df: DataFrame, rules: dict[str, str], blocked: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` of each URL.

    ``rules`` gives verdicts by host and path: ``example.org/en/`` fits all URLs of the host and
    its subdomains whose path starts with ``/en/``. The longest fitting rule is ``rule``, else null. ``listed``
    tells whether the one column of ``blocked`` holds the URL in any spelling. The verdict is the rule's;
    without a rule it is ``block`` for listed URLs and ``allow`` for others. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Columns of ``df`` with one of the five names are
    replaced. Every row of ``df`` stays.
    """
    (name,) = blocked.columns
    whole = F.when(F.col(name).rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col(name)).otherwise(F.concat(F.lit("http://"), F.col(name)))
    entries = written(blocked.select(canonical_url(whole).alias("entry")).where("entry not like '/%'").distinct(), "entries")
    blocks = min(MOST_BLOCKS, 1 + entries.count() // URLS_PER_BLOCK)
    words = [f"word{i}" for i in range(4)]

    kept = [c for c in df.columns if c.lower() not in ("host", "path", "rule", "listed", "verdict")]
    key, row = free_name(df, "canonical"), free_name(df, "row")
    keyed = df.select(F.struct(*kept).alias(row), canonical_url(F.col(url)).alias(key))
    tested = keyed.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    tested = tested.join(F.broadcast(bloom_blocks(entries, blocks)), "block", "left")
    hit = F.lit(True)
    for word, bit in zip(words, bits_of(F.col(key))):
        hit &= F.col(word).bitwiseAND(bit) == bit
    possible = F.coalesce(hit & F.col(key).isNotNull(), F.lit(False))
    others = tested.where(~possible).select(row, F.lit(False).alias("listed"))
    exact = entries.select(F.col("entry").alias(key), F.lit(True).alias("found"))
    hits = tested.where(possible).select(row, key).join(exact, key, "left")
    judged = others.union(hits.select(row, F.coalesce("found", F.lit(False)).alias("listed"))).select(f"{row}.*", "listed")

    judged = judged.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for rule, own in rules.items():
        verdict = F.when(F.col("rule") == rule, own).otherwise(verdict)
    return judged.select(*kept, "host", "path", "rule", "listed", verdict.alias("verdict"))
