"""Secrets in texts: all rules are searched in one pass over the bytes.

One automaton holds every rule and tells in one pass which rules end in which texts. There, and only there, the
rule's own automaton gives the exact spans: leftmost, longest, not overlapping within a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.llm.automaton import compile_patterns
from tiervault.llm.textblock import text_blocks


@dataclass(frozen=True)
class Rule:
    """``least_tail`` is the least length of the run that closes the pattern; shorter matches are dropped."""

    kind: str
    pattern: str
    least_tail: int = 1


#: Order matters where spans of several kinds begin at one place.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 36),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 10),
    Rule("cloud_api", r"AIza[A-Za-z0-9_-]+", 35),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 8),
)
BASE_KINDS = ("assign", "access", "hex")

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.all = compile_patterns([r.pattern for r in rules])
        self.each = [compile_patterns([r.pattern], anchored=True) for r in rules]

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Per text (kind, start, end) in code points, by start and then by the order of the rules."""
        out: list[list[tuple[str, int, int]]] = []
        for block in text_blocks(texts, 2 << 20):
            found: list[list[tuple[str, int, int]]] = [[] for _ in range(block.n)]
            at, patterns = self.all.ends(block.data)
            texts_hit, first = np.unique(np.searchsorted(block.starts, at, side="right") - 1, return_index=True)
            ended = np.bitwise_or.reduceat(patterns, first) if len(first) else patterns
            for k, rules in zip(texts_hit.tolist(), ended.tolist()):
                data = block.data[block.starts[k] : block.ends[k]]
                matches = [
                    (a, order, rule.kind, b)
                    for order, (rule, automaton) in enumerate(zip(self.rules, self.each))
                    if rules >> order & 1
                    for a, b in automaton.matches(data.tobytes(), rule.least_tail)
                ]
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                found[k] = [(kind, int(points[a]), int(points[b])) for a, _, kind, b in sorted(matches)]
            out += found
        return out


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of (kind, start, end) per text; empty for a NULL text. Positions count code points."""
    scanner = Scanner(rules)

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans = scanner.spans(texts)
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], _SPANS)

    return scan(text)


def redacted(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with each secret replaced by its kind in brackets; overlapping spans become one."""
    scanner = Scanner(rules)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts, scanner.spans(texts)):
            value = value.as_py()
            if spans:
                parts, done = [], 0
                for kind, start, end in spans:
                    if start >= done:
                        parts += [value[done:start], f"[{kind}]"]
                    done = max(done, end)
                value = "".join([*parts, value[done:]])
            out.append(value)
        return pa.array(out, pa.string())

    return redact(text)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: doc_id and ``secrets``, the array of its spans."""
    return docs.select("doc_id", secret_spans(docs["text"], rules).alias("secrets"))
