"""Read and write JSON reports of any size as a directory of named JSON Lines sections."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from lendflow.session import run_concurrently
from lendflow.sources.catalog import Table
from lendflow.sources.storage import Folder, publishing

# A section's DataFrame, or a callable that builds it while the other sections are being written.
Section = DataFrame | Callable[[], DataFrame]


def write_json_report(
    folder: Folder, name: str, sections: Mapping[str, Section]
) -> dict[str, DataFrame]:
    """Publish all sections together as ``folder/name``, replacing any previous version.

    Returns the written DataFrames, keyed by section name.
    """

    def write_section(section: Section, section_dir: Folder) -> DataFrame:
        df = section if isinstance(section, DataFrame) else section()
        df.write.json(section_dir.path, ignoreNullFields=False)
        return df

    with publishing(folder, name) as staging_dir:
        write_tasks = (
            partial(write_section, section, staging_dir / title)
            for title, section in sections.items()
        )
        return dict(zip(sections, run_concurrently(folder.spark, *write_tasks)))


def read_json_section(folder: Folder, name: str, section: Table) -> DataFrame:
    """Read one section of a published report using its declared schema."""
    section_dir = folder / name / section.name
    if not section_dir.exists():
        raise FileNotFoundError(
            f"{name} is missing from {folder.path}; run its stage first"
        )
    return folder.spark.read.json(
        section_dir.path, schema=section.ddl, mode="FAILFAST", lineSep="\n"
    )
