"""Marked stretches of a text, as ``(kind, start, end)`` in code points."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable

Span = tuple[str, int, int]

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def in_order(spans: Iterable[Span], kinds: list[str]) -> list[Span]:
    """By start, then in the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def written(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


class Covered:
    """The stretches that some spans cover together, for quick tests of others against them."""

    def __init__(self, spans: Iterable[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        """Whether a stretch from ``start`` to ``end`` shares a letter with them."""
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end


def masked(text: str, spans: Iterable[Span]) -> str:
    """``text`` with each marked stretch replaced by its kind; overlapping ones become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
