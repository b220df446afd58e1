"""Resolve each file's licence from its own notice, falling back to the nearest licence file up the folder tree.

Notices can appear anywhere in a text, and ``license_matching`` detects them map-side. Only paths and match
results are shuffled, for the joins with ancestor folders.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktally.llm.corpus import Columns, prepare_documents, map_texts
from docktally.llm.license_matching import TemplateIndex
from docktally.llm.license_templates import RIGHTS_RESERVED, UNKNOWN
from docktally.plans.staging import stage

LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[sc]e|copying)([-_][^.]*(\.[0-9]+)?)?(\.(txt|md|rst|lesser))?$"
)

_FILE_LOCATION_SCHEMA = (
    "doc_id long, repo string, folder array<string>, is_license_file boolean"
)


def _with_declared_licenses(files: DataFrame, templates: TemplateIndex) -> DataFrame:
    """Replace each file's ``text`` with the ``license`` it declares and the ``cosine`` of that match."""

    def match_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        matches = templates.licenses(
            batch["text"], batch["is_license_file"].to_numpy(zero_copy_only=False)
        )
        licenses, cosines = zip(*(match or (None, None) for match in matches))
        location_cols = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield location_cols | {"license": licenses, "cosine": cosines}

    return map_texts(
        files, match_batch, f"{_FILE_LOCATION_SCHEMA}, license string, cosine double"
    )


def _best_license_file() -> Column:
    """Select a folder's best licence file: prefer a recognized grant, then the highest cosine, then licence name."""
    is_unknown_or_reserved = F.col("license").isin(UNKNOWN, RIGHTS_RESERVED)
    return F.min(
        F.struct(
            is_unknown_or_reserved, -F.col("cosine"), "license", "cosine", "doc_id"
        )
    )


def _resolve_inherited_licenses(declared: DataFrame) -> DataFrame:
    """Return the nearest licence file in each folder or its ancestors, omitting folders that have none."""
    by_folder = declared.filter("is_license_file").groupBy(
        "repo", F.col("folder").alias("ancestor")
    )
    license_files = by_folder.agg(_best_license_file().alias("granted"))
    depths = F.sequence(F.lit(0), F.size("folder"))
    ancestors = F.explode(
        F.transform(depths, lambda depth: F.slice("folder", 1, depth))
    ).alias("ancestor")
    folder_ancestors = (
        declared.select("repo", "folder").distinct().select("repo", "folder", ancestors)
    )
    nearest = F.max_by("granted", F.size("ancestor")).alias("granted")
    candidates = folder_ancestors.join(
        stage(license_files, "license-files").hint("merge"), ["repo", "ancestor"]
    )
    return candidates.groupBy("repo", "folder").agg(nearest)


def scan_licenses(
    files: DataFrame, templates: TemplateIndex | None = None
) -> DataFrame:
    """Return the ``license`` and its origin for each file (``doc_id``, ``repo``, ``path``, ``text``).

    ``origin`` is ``notice``, ``license_file``, ``inherited`` or ``none``. ``cosine`` is the similarity of the
    selected match, and ``evidence_id`` is the file containing it. Ties are broken by licence name. An
    unrecognized notice or licence file (including a null or empty licence file) resolves to ``unknown``, as
    do the files that inherit from it. An inherited licence overrides a bare "All rights reserved". Files
    with a null ``repo`` or ``path`` neither inherit nor propagate a licence.
    """
    path_segments = F.filter(
        F.split("path", "/"), lambda segment: ~segment.isin("", ".")
    )
    files = (
        prepare_documents(files, "repo", "path")
        .withColumn("steps", path_segments)
        .select(
            "doc_id",
            "text",
            F.col("repo").cast("string").alias("repo"),
            F.slice("steps", 1, F.greatest(F.size("steps") - 1, F.lit(0))).alias(
                "folder"
            ),
            F.try_element_at("steps", F.lit(-1))
            .rlike(LICENSE_FILE_PATTERN)
            .eqNullSafe(True)
            .alias("is_license_file"),
        )
    )
    # Materialize both sides of the folder join so that adaptive query execution can split a skewed folder.
    declared = stage(
        _with_declared_licenses(files, templates or TemplateIndex()), "licenses"
    )
    inherited = stage(_resolve_inherited_licenses(declared), "folder-licenses").hint(
        "merge"
    )
    joined = declared.join(inherited, ["repo", "folder"], "left")
    can_inherit = F.col("granted").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(
            can_inherit & F.coalesce(F.col("license") == RIGHTS_RESERVED, F.lit(True)),
            "inherited",
        )
        .when(F.col("license").isNotNull(), "notice")
        .otherwise("none")
    )

    def resolve_field(field: str) -> Column:
        return F.when(origin == "inherited", F.col("granted")[field]).when(
            origin != "none", F.col(field)
        )

    return joined.select(
        "doc_id",
        resolve_field("license").alias("license"),
        origin.alias("origin"),
        resolve_field("cosine").alias("cosine"),
        resolve_field("doc_id").alias("evidence_id"),
    )
