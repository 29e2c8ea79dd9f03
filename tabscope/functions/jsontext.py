"""Recovering one JSON object from free text such as a language model's reply.

Candidates are tried in order and the first that is exactly one JSON object
(no trailing text, no duplicate keys) wins:

* ``direct``: the text with surrounding white space trimmed;
* ``fence``: the text with ```` ``` ```` / ```` ```json ```` marks removed at line
  starts and ```` ``` ```` marks removed at line ends, then trimmed;
* ``balanced``: from the first ``{`` to the brace that closes it, counting
  braces outside JSON strings only (escaped quotes respected);
* ``span``: from the first ``{`` to the last ``}``.

Everything is a Spark expression: the brace scan is a higher-order
``aggregate`` over the characters, so it runs inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METHODS = ["direct", "fence", "balanced", "span"]


def _closing_brace(text: Column, start: Column) -> Column:
    """1-based position of the brace closing the '{' at ``start`` (1-based),
    ignoring braces inside JSON strings; 0 when it never closes."""
    chars = F.split(F.substring(text, start, 1 << 30), "")
    init = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("instr"), F.lit(False).alias("esc"),
                    F.lit(0).alias("pos"), F.lit(0).alias("end"))

    def step(acc, ch):
        pos = acc["pos"] + 1
        done = acc["end"] > 0
        in_str, esc, depth = acc["instr"], acc["esc"], acc["depth"]
        new_esc = F.when(done, esc).when(in_str & ~esc & (ch == "\\"), True).otherwise(False)
        new_in = (F.when(done, in_str)
                  .when(in_str & ~esc & (ch == '"'), False)
                  .when(~in_str & (ch == '"'), True).otherwise(in_str))
        opens = ~done & ~in_str & (ch == "{")
        closes = ~done & ~in_str & (ch == "}")
        new_depth = F.when(opens, depth + 1).when(closes, depth - 1).otherwise(depth)
        new_end = F.when(closes & (new_depth == 0), pos).otherwise(acc["end"])
        return F.struct(new_depth.alias("depth"), new_in.alias("instr"), new_esc.alias("esc"),
                        pos.alias("pos"), new_end.alias("end"))

    end = F.aggregate(chars, init, step)["end"]
    return F.when(end > 0, start + end - 1).otherwise(F.lit(0))


def _single_object(cand: Column) -> Column:
    """True when the candidate is exactly one JSON object without duplicate keys."""
    starts = F.substring(cand, 1, 1) == "{"
    parsed = F.try_parse_json(cand)
    is_object = parsed.isNotNull() & F.schema_of_variant(parsed).startswith("OBJECT")
    # the character scan is the expensive test: it runs only for candidates that parse
    closes_at_end = F.when(starts & is_object, _closing_brace(cand, F.lit(1)) == F.length(cand))
    return F.coalesce(closes_at_end, F.lit(False))


def candidates(text: Column) -> list[tuple[str, Column]]:
    direct = F.regexp_replace(text, r"^\s+|\s+$", "")
    fence = F.regexp_replace(F.regexp_replace(text, r"(?m)^```(json)?", ""), r"(?m)```$", "")
    fence = F.regexp_replace(fence, r"^\s+|\s+$", "")
    first = F.instr(text, "{")
    close = _closing_brace(text, first)
    balanced = F.when((first > 0) & (close > 0), F.substring(text, first, close - first + 1))
    last = F.length(text) - F.instr(F.reverse(text), "}") + 1
    span = F.when((first > 0) & (F.instr(text, "}") > 0) & (last > first),
                  F.substring(text, first, last - first + 1))
    return [("direct", direct), ("fence", fence), ("balanced", balanced), ("span", span)]


def _parses_as_object(cand: Column) -> Column:
    parsed = F.try_parse_json(cand)
    return parsed.isNotNull() & F.schema_of_variant(parsed).startswith("OBJECT")


def recover_json(text: Column) -> Column:
    """struct<method string, json string>: the winning rule and candidate, or nulls."""
    result = F.struct(F.lit(None).cast("string").alias("method"), F.lit(None).cast("string").alias("json"))
    for name, cand in reversed(candidates(text)):
        # the balanced block closes at its own end by construction: parsing is the whole test
        test = _parses_as_object(cand) if name == "balanced" else _single_object(cand)
        ok = cand.isNotNull() & F.coalesce(test, F.lit(False))
        result = F.when(ok, F.struct(F.lit(name).alias("method"), cand.alias("json"))).otherwise(result)
    empty = text.isNull() | (text == "")
    return F.when(empty, F.struct(F.lit(None).cast("string").alias("method"),
                                  F.lit(None).cast("string").alias("json"))).otherwise(result)
