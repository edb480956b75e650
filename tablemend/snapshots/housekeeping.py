"""Find unreferenced data folders for storage cleanup, since jobs never delete tables or reports."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tablemend.errors import SnapshotError
from tablemend.sources import folders
from tablemend.sources.snapshot import versions
from tablemend.sources.working_copy import DATA_FOLDER_PATTERN, REPORTS


def list_unused_folders(
    spark: SparkSession, source: str, keep_versions: int = 1
) -> DataFrame:
    """List a target's data folders that its latest versions do not reference, such as those left by aborted runs.

    Run this only while no job is writing to the folder. Other targets derived from an older version may still
    reference the listed folders.
    """
    retained_versions = list(islice(versions(spark, source), keep_versions))
    if not retained_versions:
        raise SnapshotError(f"{source} has no version to keep")
    datasets = [
        db.dataset(table) for db in retained_versions for table in db.table_names
    ]
    datasets += [
        db.report_dataset(report)
        for db in retained_versions
        for report in db.report_names
    ]
    referenced_paths = {path for dataset in datasets for path in dataset.paths}
    # A partitioned table references the subfolders of a write, so include their parent folder too.
    referenced_paths |= {path.rpartition("/")[0] for path in referenced_paths}
    existing_paths = {
        f"{parent}/{name}/{data_folder}"
        for parent in (
            retained_versions[0].folder,
            f"{retained_versions[0].folder}/{REPORTS}",
        )
        for name in folders.list_names(spark, parent)
        for data_folder in folders.list_names(spark, f"{parent}/{name}")
        if DATA_FOLDER_PATTERN.fullmatch(data_folder)
    }
    return spark.createDataFrame(
        zip(sorted(existing_paths - referenced_paths)), "folder string"
    )
