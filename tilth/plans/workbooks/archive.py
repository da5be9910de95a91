"""Ingest submitted workbook files into the archive, a versioned, append-only cell table.

Each ingestion batch first records its files and their content digests in the ledger at ``<archive>/archived_files``,
then appends their cells under the batch label. A ledger entry is committed only once the archive has that label, so
an interruption at any point neither loses nor duplicates a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators.columns import union_all
from tilth.operators.joins import join_on, lookup
from tilth.plans.workbooks import glossary, grids, merge, observations
from tilth.plans.workbooks.grids import SHEET
from tilth.session import cleans_up, staged
from tilth.sources import workbooks
from tilth.sources.catalog import SCHEMAS
from tilth.sources.files import Inbox
from tilth.sources.tables import Table, publish

COUNT_COLUMNS = ("n_cells", "n_rows", "n_bad_keys", "n_observations", "n_unknown_names")
_WORKBOOK_KEYS = ["workbook_id"]


def open_archive(spark: SparkSession, path: str) -> Table:
    """Open the archive at ``path``. It is empty until the first append."""
    return Table(spark, path, SCHEMAS["workbook_cells"])


@cleans_up
def archive_folder(
    folder: str,
    archive_path: str,
    dictionary: DataFrame,
    output: str,
    *,
    register: DataFrame | None = None,
    unit_factors: DataFrame | None = None,
) -> DataFrame:
    """Append the cells of each workbook in a folder to the archive exactly once, and return a receipt per file.

    A file's ``verdict`` is the first match among ``unreadable``, ``id_taken`` (the archive has a different workbook
    with the same id), ``copy`` (byte-identical to the archived file ``copy_of``) and ``archived``. Among identical new
    files, the lowest id is archived. Without a ``register``, ids are hashes of the file path and timestamp.
    Receipts for archived files include the ``COUNT_COLUMNS``: non-empty cells and, for template sheets, rows, rows
    with an unparseable key, observations, and columns missing from the ``dictionary`` cell table. These validation
    issues never cause a rejection.

    Writes ``receipts`` and ``rejected_files`` under ``output``, along with the archived files' ``observations`` and
    the locations of their ``unknown_names`` and ``unreadable_keys``. Reruns are idempotent and do not decode archived
    files again.
    """
    spark = dictionary.sparkSession
    inbox = workbooks.list_workbooks(spark, folder, register, lasting_ids=True)
    files, cells = _ingest_inbox(inbox, open_archive(spark, archive_path))
    is_archived = F.col("verdict") == "archived"
    publish(files.filter(~is_archived), f"{output}/rejected_files")
    observations.pool_observations(cells, unit_factors, f"{output}/observations")
    counts = [
        F.when(is_archived, F.zeroifnull(name)).alias(name) for name in COUNT_COLUMNS
    ]
    receipts = lookup(
        files, _validate_workbooks(cells, dictionary, output), _WORKBOOK_KEYS
    )
    return publish(
        receipts.select("workbook_id", "path", "verdict", "copy_of", *counts),
        f"{output}/receipts",
    )


def _ingest_inbox(inbox: Inbox, archive: Table) -> tuple[DataFrame, DataFrame]:
    """Archive new files. Return each file's verdict and the cells of those archived in this or an earlier batch."""
    schema = "workbook_id bigint, path string, digest string, intake string"
    ledger = Table(archive.spark, f"{archive.path}/archived_files", schema)
    label = f"intake-{uuid.uuid4().hex}"
    committed_labels = {version.label for version in archive.versions()}
    committed_files = ledger.read(
        versions=[
            version
            for version in ledger.versions()
            if version.label in committed_labels
        ]
    ).drop("path")

    digests = inbox.open().select(
        "workbook_id", "path", F.sha2("content", 256).alias("digest")
    )
    files = staged(lookup(digests, committed_files, ["workbook_id", "digest"]))
    pending = inbox.transform(
        join_on,
        files.filter(F.isnull("intake")).select(_WORKBOOK_KEYS),
        _WORKBOOK_KEYS,
        "left_semi",
    )
    decoded = staged(workbooks.decode_workbooks(pending))
    files = staged(
        _with_verdicts(
            files,
            workbooks.get_unreadable_files(decoded),
            archive.read(),
            committed_files,
        )
    )

    archived_files = files.filter(F.col("verdict") == "archived").fillna(
        {"intake": label}
    )
    batch_labels = {
        row.intake for row in archived_files.select("intake").distinct().collect()
    }
    if label in batch_labels:
        new_files = archived_files.filter(F.col("intake") == label).select(
            "workbook_id", "path", "digest", "intake"
        )
        ledger.append(new_files, label)
        archive.append(
            workbooks.get_readable_cells(decoded)
            .join(new_files, _WORKBOOK_KEYS, "left_semi")
            .drop("kind"),
            label,
        )
    cells = archive.read(
        versions=[
            version for version in archive.versions() if version.label in batch_labels
        ]
    )
    return files.drop("digest", "intake"), cells.join(
        archived_files, _WORKBOOK_KEYS, "left_semi"
    )


def _with_verdicts(
    files: DataFrame,
    unreadable: DataFrame,
    archived_cells: DataFrame,
    committed_files: DataFrame,
) -> DataFrame:
    archived_ids = archived_cells.select(
        "workbook_id", F.lit(True).alias("held")
    ).distinct()
    rejection_reason = F.when(F.isnotnull("problem"), "unreadable").when(
        F.col("held") & F.isnull("intake"), "id_taken"
    )
    files = (
        lookup(
            lookup(files, unreadable.drop("path"), _WORKBOOK_KEYS),
            archived_ids,
            _WORKBOOK_KEYS,
        )
        .withColumn("verdict", rejection_reason)
        .drop("held")
    )
    original_id = F.min_by(
        "workbook_id", F.struct(F.isnull("intake"), "workbook_id")
    ).alias("copy_of")
    originals = (
        union_all([committed_files, files.filter(F.isnull("verdict"))])
        .groupBy("digest")
        .agg(original_id)
    )
    is_duplicate = F.isnull("verdict") & (F.col("copy_of") != F.col("workbook_id"))
    verdict = F.coalesce("verdict", F.when(is_duplicate, "copy").otherwise("archived"))
    verdict_columns = {
        "verdict": verdict,
        "copy_of": F.when(is_duplicate, F.col("copy_of")),
    }
    return lookup(files, originals, ["digest"]).withColumns(verdict_columns)


def _validate_workbooks(
    cells: DataFrame, dictionary: DataFrame, output: str
) -> DataFrame:
    """Publish validation issues in the template sheets and return the ``COUNT_COLUMNS`` for each workbook."""
    templates = grids.template_cells(cells)
    layout = staged(
        merge.with_roles(grids.columns_by_name(templates), observations.KEYS)
    )
    known_names = glossary.read_definitions(dictionary, glossary.DICTIONARY).select(
        F.col("variable_name").alias("name")
    )
    unknown_names = publish(
        join_on(layout, known_names, ["name"], "left_anti").drop("role"),
        f"{output}/unknown_names",
    )

    data_cells = join_on(
        grids.data_cells(grids.drop_null_markers(templates)),
        layout,
        [*SHEET, "col_no"],
        "left",
    )
    bad_keys = publish(
        data_cells.filter(merge.is_unreadable_key()), f"{output}/unreadable_keys"
    )
    observation_count = F.count_if(F.isnotnull("name") & F.isnull("role")).alias(
        "n_observations"
    )
    partial_counts = [
        cells.groupBy(_WORKBOOK_KEYS).agg(F.count("text").alias("n_cells")),
        data_cells.groupBy(*SHEET, "row_no").agg(
            F.lit(1).alias("n_rows"), observation_count
        ),
        bad_keys.select(*SHEET, "row_no", F.lit(1).alias("n_bad_keys")).distinct(),
        unknown_names.select("workbook_id", F.lit(1).alias("n_unknown_names")),
    ]
    return (
        union_all(partial_counts)
        .groupBy(_WORKBOOK_KEYS)
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
