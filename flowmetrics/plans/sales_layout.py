"""Where the sales jobs keep their tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SalesLayout:
    """Paths of every table the sales jobs write under one lake root."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean/parquet"

    @property
    def clean_by_category(self) -> str:
        return f"{self.root}/clean/partitioned_by_category"

    def curated(self, name: str) -> str:
        return f"{self.root}/curated/{name}"

    def serving(self, name: str) -> str:
        return f"{self.root}/serving/{name}"

    def increments(self, batch: str) -> str:
        """Exports added to the clean layer that the batch run ``batch`` wrote."""
        return f"{self.root}/increments/{batch}"
