"""The key lists that drive record pruning and cleaning.

Rules live in a small table ``(rule_set, name)`` so that a data team can change
them without code. Five rule sets are used:

* ``prune_deny``: keys removed by the first pass (capture-time pruning).
* ``prune_media``: keys that mark a media object for the first pass (any one).
* ``clean_deny``: keys removed by the second pass (cleaning).
* ``clean_media``: keys that mark a media object for the second pass (two or more).
* ``allow``: the top-level fields a cleaned record may keep.

Rules become literals inside the plan, so they are read once on the driver.
The table is configuration, not data: its size is checked before reading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.tree import TreeRule

RULE_SETS = ("prune_deny", "prune_media", "clean_deny", "clean_media", "allow")

# Rule tables larger than this are not configuration and are refused.
MAX_RULE_ROWS = 10_000


@dataclass(frozen=True)
class Rules:
    prune_deny: frozenset[str]
    prune_media: frozenset[str]
    clean_deny: frozenset[str]
    clean_media: frozenset[str]
    allow: frozenset[str]

    def names(self, rule_set: str) -> frozenset[str]:
        if rule_set not in RULE_SETS:
            raise ValueError(f"unknown rule set {rule_set!r}; expected one of {RULE_SETS}")
        return getattr(self, rule_set)

    @classmethod
    def from_table(cls, rule_keys: DataFrame) -> Rules:
        """Read the rules from a ``(rule_set, name)`` DataFrame."""
        rows = (
            rule_keys.where(F.col("rule_set").isin(*RULE_SETS) & F.col("name").isNotNull())
            .select("rule_set", "name")
            .limit(MAX_RULE_ROWS + 1)
            .collect()
        )
        if len(rows) > MAX_RULE_ROWS:
            raise ValueError(f"rule table holds more than {MAX_RULE_ROWS} rows")
        found: dict[str, set[str]] = {name: set() for name in RULE_SETS}
        for row in rows:
            found[row["rule_set"]].add(row["name"])
        return cls(**{name: frozenset(found[name]) for name in RULE_SETS})

    # --- the passes ---------------------------------------------------------

    def prune_rule(self) -> TreeRule:
        """Pass 1, run on captured detail records.

        Drops ``prune_deny`` keys and fields holding a media object (any one
        ``prune_media`` key), then fields left as ``{}`` or ``[]``. Object
        elements of lists are pruned too and dropped when empty; nulls, other
        elements, lists inside lists and strings stay as they are.
        """
        return TreeRule(
            deny_keys=self.prune_deny,
            media_keys=self.prune_media,
            media_quorum=1,
            drop_media_fields=True,
            drop_empty_fields=True,
            drop_empty_object_elements=True,
            descend_nested_lists=False,
        )

    def clean_rule(self) -> TreeRule:
        """Pass 2, run on exported or pruned records.

        Drops ``clean_deny`` keys, nulls and media objects (two or more
        ``clean_media`` keys) everywhere, cleans every string, drops fields
        left as ``{}`` or ``[]`` (list elements that end empty stay), then
        keeps the ``allow`` fields. A media root or an empty result is rejected.
        """
        return TreeRule(
            deny_keys=self.clean_deny,
            media_keys=self.clean_media,
            media_quorum=2,
            drop_null_fields=True,
            drop_media_fields=True,
            drop_empty_fields=True,
            drop_null_elements=True,
            drop_media_elements=True,
            clean_strings=True,
            reject_media_root=True,
            keep_root_keys=self.allow,
            reject_empty_root=True,
        )
