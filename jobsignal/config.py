"""Settings shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass

# Families of the term vocabulary, in the order the extracted table lists them.
FAMILIES = ("frameworks", "languages", "design_patterns", "skills")


@dataclass(frozen=True)
class SalarySettings:
    """How salary amounts become buckets.

    ``dong_per_dollar`` converts dollar amounts, ``bucket_width`` is the bucket
    size in millions of dong and ``top_bucket`` is the lower bound of the last,
    open-ended bucket.
    """

    dong_per_dollar: int = 23_000
    bucket_width: int = 5
    top_bucket: int = 100

    def __post_init__(self):
        if self.bucket_width <= 0 or self.top_bucket < 0 or self.dong_per_dollar <= 0:
            raise ValueError("salary settings must be positive")
        if self.top_bucket % self.bucket_width:
            raise ValueError("top_bucket must be a multiple of bucket_width")

    @property
    def top_index(self) -> int:
        return self.top_bucket // self.bucket_width


DEFAULT_SALARY = SalarySettings()
