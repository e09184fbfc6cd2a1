"""Data protection jobs: erase deleted farms and publish pseudonymised metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.pseudonyms import MIN_FARMS, pseudonymise
from furrow.plans.dataset import FarmData, Tables
from furrow.plans.erasure import ErasableTables
from furrow.session import new_work_folder
from furrow.sources.exports import OutputFolder

logger = logging.getLogger(__name__)

TRIAL_SECRET = "trial-release"


def erase_farm_data(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write all layers, erase farms deleted from the register, and count erased and retained rows.

    The input tables are not modified.
    """
    data = FarmData.of(spark, tables)
    stored_tables = ErasableTables(
        spark, output or new_work_folder(spark), data.cleaning
    )
    stored_tables.load(data.raw_readings, data.raw_farms, data.table("farm_updates"))
    return stored_tables.erase_departed()


def pseudonymised_release(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    secret: str = TRIAL_SECRET,
    min_farms: int = MIN_FARMS,
) -> DataFrame:
    """Publish pseudonymised daily metrics, suppressing labels shared by too few farms.

    Overwrites the previous release. The default secret is public and intended for trials only.
    """
    if secret == TRIAL_SECRET:
        logger.warning(
            "The trial secret is public; do not hand this release to outsiders"
        )
    outputs = OutputFolder.given_or_new(spark, output)
    release = pseudonymise(FarmData.of(spark, tables).daily, secret, min_farms)
    outputs.write_parquet("release", release)
    return outputs.read_parquet("release")
