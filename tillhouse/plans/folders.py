"""Storage paths for a job's input and output layers."""

from __future__ import annotations

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class StoragePaths:
    """Paths or URIs on storage that all executors share."""

    landing: str
    bronze: str
    silver: str
    gold: str
    quarantine: str
    dead_letter: str
    quality: str
    checkpoints: str
    audit: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> StoragePaths:
        """Build each path as ``<root>/<field name>`` unless it is set in ``overrides``."""
        return cls(**{**{f.name: f"{root}/{f.name}" for f in fields(cls)}, **overrides})

    def delivery(self, dataset: str) -> str:
        """Return a dataset's landing path, either a file or a directory of part files."""
        return f"{self.landing}/{dataset}.csv"
