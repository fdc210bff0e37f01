"""Alignment settings shared by the operators.

The settings mirror the aligner's command-line options: seed length and
mismatches, effort, the score function, penalties, fragment bounds and
reporting mode.  They are plain values so that every operator stays a pure
function of its input DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class AlignOptions:
    seed_len: int = 22
    seed_mismatches: int = 0
    seed_cap: int | None = 1000
    effort: int | None = 15
    score_min: str = "L,-0.6,-0.6"
    n_penalty: int = 1
    mismatch_max: int = 6
    mismatch_min: int = 2
    read_gap_open: int = 5
    read_gap_extend: int = 3
    ref_gap_open: int = 5
    ref_gap_extend: int = 3
    min_frag: int = 0
    max_frag: int = 500
    gapped: bool = True
    rescue: bool = True
    stride: int = 1000
    overlap: int = 600

    def with_(self, **kw) -> "AlignOptions":
        return replace(self, **kw)

    def check(self) -> None:
        if self.seed_mismatches not in (0, 1):
            raise ValueError("seed mismatches must be 0 or 1")
        if self.seed_len < 1 or self.seed_len > 31:
            raise ValueError("seed length must lie in 1..31")
        if self.overlap < self.seed_len - 1:
            raise ValueError("tile overlap must hold a whole seed")
