"""Filtering URLs with many wildcard rules at once.

The rules become one automaton whose states are the bits of a few machine words: a
Shift-And scan with self-loops for wildcards. One step over a character moves every
rule forward at once, here for a whole batch of URLs together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from periodmart.llm.batches import map_batches

WORD = 64
ONE = np.uint64(1)
HOST = re.compile(r"[^/?#]*")
PATH = re.compile(r"[^?#]*")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class GlobAutomaton:
    """Matches whole strings against all ``globs``.

    ``*`` stands for any run of characters but ``/``, and ``**`` for any run.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        states: list[tuple[int, str]] = []  # the byte that leads there (-1: a rule's start), the wildcard after it
        starts, self.last = [], []
        for glob in globs:
            starts.append(len(states))
            states.append((-1, ""))
            for part in re.findall(rb"\*+|[^*]", glob.encode(), re.S):
                if part.startswith(b"*"):
                    states[-1] = (states[-1][0], max(states[-1][1], part.decode()[:2]))
                else:
                    states.append((part[0], ""))
            self.last.append(len(states) - 1)
        self.width = max(1, -(-len(states) // WORD))
        self.start = self._mask(starts)
        self.step = np.stack([self._mask([i for i, (b, _) in enumerate(states) if b == c]) for c in range(256)])
        free = self._mask([i for i, (_, w) in enumerate(states) if w == "**"])
        held = self._mask([i for i, (_, w) in enumerate(states) if w == "*"])
        self.stay = np.stack([free if c == ord("/") else free | held for c in range(256)])

    def _mask(self, bits: list[int]) -> np.ndarray:
        words = np.zeros(self.width, np.uint64)
        for bit in bits:
            words[bit // WORD] |= ONE << np.uint64(bit % WORD)
        return words

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """For each text, whether each glob matches it."""
        raw = [text.encode() for text in texts]
        lengths = np.array([len(b) for b in raw], np.int64)
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        codes = np.frombuffer(b"".join(raw), np.uint8)
        state = np.tile(self.start, (len(raw), 1))
        # The longest texts come first, so those that still have a character are a prefix.
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for at, n in enumerate(active):
            now, c = state[:n], codes[begins[:n] + at]
            moved = now << ONE
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD - 1)
            state[:n] = (moved & self.step[c]) | (now & self.stay[c])
        out = np.empty((len(raw), len(self.last)), bool)
        for i, bit in enumerate(self.last):
            out[order, i] = (state[:, bit // WORD] >> np.uint64(bit % WORD)) & ONE > 0
        return out


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-cased host and the path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = HOST.match(rest).group()
    return host.translate(UPPER), PATH.match(rest, len(host)).group()


def judge_urls(rows: DataFrame, rules: Sequence[tuple[str, str]], globs: Sequence[tuple[str, str]] = (),
               default: str = "allow", url_column: str = "url") -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are (host and path, verdict) pairs such as ``("example.com/en/", "block")``.
    One fits its host and all subdomains, for paths that start as its own; the longest
    wins, and ``rule`` names it. Where none fits, the first fitting pair of ``globs``
    decides, and ``default`` after that. Globs see ``.host/path``, with a dot first. A null
    URL has an empty host and path. Columns with the four names are replaced.
    """
    rules = sorted(rules, key=lambda r: -len(r[0]))
    verdicts = [*(v for _, v in rules), *(v for _, v in globs), default]
    names = [*(r for r, _ in rules), *[None] * (len(globs) + 1)]
    automaton = GlobAutomaton([*(f"*.{rule}**" for rule, _ in rules), *(glob for glob, _ in globs), "**"])
    rows = rows.drop("host", "path", "rule", "verdict")

    def judge(batch: dict[str, list]) -> dict[str, list]:
        split = [host_and_path(url) for url in batch[url_column]]
        first = automaton.matches([f".{host}{path}" for host, path in split]).argmax(axis=1)
        return batch | {"host": [s[0] for s in split], "path": [s[1] for s in split],
                        "rule": [names[i] for i in first], "verdict": [verdicts[i] for i in first]}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows, judge, f"{schema}, host string, path string, rule string, verdict string")
