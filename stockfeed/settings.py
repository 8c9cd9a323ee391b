"""Job settings, frozen so one run sees one configuration."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Number of size slots a style has: quantity columns Q11..Q23 and LY11..LY23.
SIZE_SLOTS = 13

# Slot number given to the parent row of a group, so it sorts after the sizes.
PARENT_SLOT = SIZE_SLOTS + 1


@dataclass(frozen=True)
class FeedSettings:
    """What a feed run computes.

    season      season code whose styles sort one year later (matched ignoring case)
    branches    branch codes whose stock is sold online
    chunk_size  style-colour groups per chunk file of a chunked feed
    legacy      keep the original feed's values (negative stock, gross-based parent
                flag, second remark looked up in the first family, empty and bare SKUs,
                sums multiplied by repeated dimension rows); False fixes all of them
    strict      fail the run instead of quarantining groups without a delivery date
    escape_quotes  double quotes inside values in feed files; None means "when not
                legacy", since the original feed copied them unescaped
    """

    season: str = "S19"
    branches: tuple[str, ...] = ("A", "G")
    chunk_size: int = 5000
    legacy: bool = True
    strict: bool = False
    escape_quotes: bool | None = None

    @property
    def quote_escaping(self) -> bool:
        return (not self.legacy) if self.escape_quotes is None else self.escape_quotes

    def corrected(self) -> "FeedSettings":
        return replace(self, legacy=False)

    def with_strict(self) -> "FeedSettings":
        return replace(self, strict=True)
