"""Write-once output folders. The manifest is written last, so readers can tell that the job completed."""

from pyspark.sql import SparkSession

from fleetgauge.sources.folders import Folder
from fleetgauge.sources.outputs import Edition, MissingOutputError


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. Raise `FileExistsError` if it is not empty."""
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty. Outputs are never overwritten.")
    return Folder(spark, folder).create()


def get_completed_output(spark: SparkSession, folder: str) -> Edition:
    """Return the output in `folder`. Raise `MissingOutputError` if it is missing or incomplete."""
    output = Edition(spark, folder)
    if not output.is_published():
        raise MissingOutputError(f"{folder} holds no complete output.")
    return output
