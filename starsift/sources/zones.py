"""The storage layout shared by writers and readers."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starsift.sources.filesystem import join
from starsift.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Zones:
    """Paths of the data zones under one storage root, in pipeline order."""

    root: str

    @classmethod
    def under(cls, spark: SparkSession, root: str | None) -> "Zones":
        """Return the zones under ``root``, or under a new scratch folder if no root is given."""
        return cls(root or create_scratch_folder(spark))

    @property
    def landing(self) -> str:
        """Path of the tab-separated source files, as delivered."""
        return join(self.root, "landing")

    @property
    def cleaned(self) -> str:
        """Path of the cleaned reviews."""
        return join(self.root, "raw", "reviews")

    @property
    def features(self) -> str:
        """Path of the feature table."""
        return join(self.root, "trusted", "features")

    @property
    def model(self) -> str:
        """Path of the saved classifier."""
        return join(self.root, "models", "sentiment")

    def report(self, name: str) -> str:
        """Return the path of the source tables for one group of charts."""
        return join(self.root, "visualizations", name)

    def quarantine(self, name: str) -> str:
        """Return the path for input rejected by a reader or a validation check."""
        return join(self.root, "quarantine", name)

    def export(self, name: str) -> str:
        """Return the path of a table exported for downstream use."""
        return join(self.root, "exports", name)

    def progress(self, job: str) -> str:
        """Return the path where a workflow stage or a stream records its progress."""
        return join(self.root, "progress", job)
