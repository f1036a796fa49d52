"""Text quality rules, tried in the order that rejects most for the least work.

Everything here is built from SQL functions.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.sources.scratch import settle

#: Rows of the sample on which the rules are timed.
SAMPLE_ROWS = 2_000
#: How often each text of the sample is judged in a run, and how many runs are made.
REPEATS, RUNS = 4, 2
#: Words of a window that counts as repeated when it is found again.
WINDOW = 8


class Rule(NamedTuple):
    """A reason to reject a text: an SQL condition over its measures."""

    name: str
    fails: str


#: The least that every text must meet.
BASE = (
    Rule("few words", "n_words < 20"),
    Rule("repeated passages", "100 * n_repeat_words > 30 * n_words"),
)

RULES = (
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("capitals", "2 * n_capitals > word_chars"),
    Rule("stutter", "5 * n_stutters > n_words"),
    Rule("repeated lines", "n_dup_lines > 5 and 2 * n_dup_lines > n_lines"),
    Rule("word length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)


#: Measures that only some rules need, as SQL over the prepared text; each is
#: computed when its rule is tried.
RULE_MEASURES = {
    "n_capitals": "(length(_text) - length(regexp_replace(_text, '[A-Z]+', '')))",
    "n_stutters": "size(filter(_hashes, (x, i) -> x <=> get(_hashes, i - 1)))",
    "n_lines": "size(_lines)",
}


def _prepared(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (as ``_row``) with their measures and what these are made from."""
    inner = ", ".join(f"get(_hashes, i + {k})" for k in range(1, WINDOW))
    steps = {
        "_text": F.coalesce("text", F.lit("")),
        "_words": F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != ""),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        "_windows": F.expr(f"transform(slice(_hashes, 1, greatest(0, size(_hashes) - {WINDOW - 1})),"
                           f" (x, i) -> xxhash64(x, {inner}))"),
        # Only texts with a repeated window are sorted: equal ones then stand side by side.
        "_sorted": F.expr("""if(size(array_distinct(_windows)) = size(_windows), array(),
            array_sort(transform(_windows, (x, i) -> struct(x as window, i as place))))"""),
        "_repeats": F.expr("""array_sort(transform(filter(
            transform(_sorted, (x, i) -> struct(x.place as place,
                x.window <=> get(_sorted, i - 1).window or x.window <=> get(_sorted, i + 1).window as again)),
            x -> x.again), x -> x.place))"""),
    }
    out = docs.select(F.struct("*").alias("_row"), "text")
    for name, value in steps.items():
        out = out.withColumn(name, value)
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.expr(f"""aggregate(_repeats, struct(0 as n, 0 as stop),
            (a, i) -> struct(a.n + i + {WINDOW} - greatest(a.stop, i) as n, i + {WINDOW} as stop), a -> a.n)"""),
    }
    return out.select("_row", "_text", "_hashes", "_lines", *[v.cast("long").alias(k) for k, v in measures.items()])


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _with_row(prepared: DataFrame, docs: DataFrame, *results: str) -> DataFrame:
    own = [F.col("_row")[c].alias(c) for c in docs.columns if c not in results]
    return prepared.select(*own, *results)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of ``text``, as ``long`` columns.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (code points in
    them), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier one) and ``n_repeat_words`` (words in windows of eight that
    occur twice or more).  All are zero for a null or blank text.  Columns of these
    names are replaced.  A query that uses only some of them computes only those.
    """
    return _with_row(_prepared(docs), docs, *MEASURES)


def _fails(rule: Rule) -> Column:
    return F.expr(re.sub(r"\w+", lambda m: RULE_MEASURES.get(m[0], m[0]), rule.fails))


def ordered(docs: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejected rows per second, highest first, as timed on a sample.

    The sample is measured and written first, so that a rule's time is its own: that
    of its fastest run, less that of a rule that never fails.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = settle(_prepared(docs.select("text").sample(min(1.0, SAMPLE_ROWS / total), seed=7)).drop("_row"), "sample")
    repeated = sample.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def tried(fails: Column) -> tuple[float, int]:
        seconds = []
        for _ in range(RUNS):
            began = time.perf_counter()
            rejected = repeated.agg(F.count_if(fails)).first()[0]
            seconds.append(time.perf_counter() - began)
        return min(seconds), rejected

    tried(F.col("n_words") < 0)  # the first runs also load and compile
    idle, _ = tried(F.col("n_words") < 0)
    worth = {}
    for rule in rules:
        seconds, rejected = tried(_fails(rule))
        worth[rule] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=worth.__getitem__, reverse=True)


def _first_failed(rules: Sequence[Rule]) -> Column:
    """The first rule that a prepared text fails, or null; later ones aren't tried."""
    out = F
    for rule in rules:
        out = out.when(_fails(rule), F.lit(rule.name))
    return out.otherwise(F.lit(None).cast("string"))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``rejected_by``.

    A text is rejected by the first rule that it fails, tried in the order of
    :func:`ordered`.  Only for rejected texts the others are tried too: ``rejected_by``
    names the base rule or else, by name, the first of the rules that the text fails,
    whatever the order.  It is null for a text to keep.  Null, empty and blank texts
    have too few words.
    """
    rejected = _first_failed([*BASE, *ordered(docs, rules)]).isNotNull()
    judged = _prepared(docs).withColumn("base_failed", F.expr(" or ".join(f"({r.fails})" for r in BASE))).withColumn(
        "rejected_by", F.when(rejected, _first_failed([*BASE, *sorted(rules)])))
    return _with_row(judged, docs, *MEASURES, "base_failed", "rejected_by")
