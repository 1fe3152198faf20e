"""Input tables, stored as one Parquet file or folder per table, named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assaylens.operators.rows import compute_fingerprint
from assaylens.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class LabTables:
    """The tables in `folder`, read on demand with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def version(self, *names: str) -> str:
        """Return a fingerprint of the named tables' file metadata, without opening any file."""
        paths = [f"{self.folder}/{name}.parquet" for name in names]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return compute_fingerprint(files.drop("content"))

    @property
    def mappings(self) -> DataFrame:
        """Manually maintained mappings from measurands to controls and EQA analytes."""
        return self.read("mappings")

    @property
    def qc_report(self) -> DataFrame:
        """Statistics per control, instrument and lot."""
        return self.read("qc_report")

    @property
    def eqa_results(self) -> DataFrame:
        """External quality assessment (EQA) results and their targets, as entered."""
        return self.read("eqa_results")

    @property
    def eqa_exclusions(self) -> DataFrame:
        """Manually excluded specimens."""
        return self.read("eqa_exclusions")

    @property
    def analyte_scrape(self) -> DataFrame:
        """Name/value statistics scraped from the EQA schemes' pages."""
        return self.read("analyte_scrape")

    @property
    def targets(self) -> DataFrame:
        """All versions of the performance limits."""
        return self.read("targets")

    @property
    def report_requests(self) -> DataFrame:
        """Requests for report documents."""
        return self.read("report_requests")

    @property
    def report_templates(self) -> DataFrame:
        """All versions of the Word templates, both assay-specific and generic."""
        return self.read("report_templates")

    @property
    def inbox_files(self) -> DataFrame:
        """Raw content of incoming files that have not been ingested yet."""
        return self.read("inbox_files")
