"""Data retention enforcement for the clickstream tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tillstream.functions.times import timestamp_literal
from tillstream.jobs.writers import Destination
from tillstream.operators.frames import union_by_name
from tillstream.session import materialise


def anonymise_expired_visitors(destination: Destination, cutoff: datetime) -> list[str]:
    """Anonymise expired rows in ``schemas.RETAINED_PIXEL_TABLE_SCHEMAS`` tables and drop expired quarantined messages.

    A row is expired if it was published before ``cutoff``. Its user ID and user agent are cleared unless the user has
    an unexpired row in any of the tables. The job is idempotent and can be safely rerun after an interruption.

    Returns the directories of the replaced files, which still contain the erased values. The job does not delete
    files from the tables passed to it, so erasure is only complete once the table owner removes these directories.
    """
    is_expired = isnotnull("publish_time") & (
        col("publish_time") < timestamp_literal(cutoff)
    )
    recent_users_df = union_by_name(
        table.read().where(~is_expired).select("USER_ID")
        for table in destination.tables.values()
    )
    active_users_df = materialise(
        recent_users_df.where("USER_ID != ''").distinct().toDF("active")
    )

    def anonymise(df: DataFrame, load_id: str) -> DataFrame:
        is_retained = ~is_expired | isnotnull("active")
        masked_columns = {
            "USER_ID": when(is_retained, df.USER_ID),
            "USER_AGENT": when(is_retained, df.USER_AGENT).otherwise(""),
        }
        # Both sides of the join are plain scans, so adaptive query execution can split skewed user IDs.
        return df.join(
            active_users_df, col("USER_ID") == col("active"), "left"
        ).withColumns(masked_columns)

    rewrite_name = f"erasure-{cutoff.timestamp():.0f}"
    for table in destination.tables.values():
        table.rewrite(rewrite_name, anonymise)
    destination.quarantine.rewrite(
        rewrite_name, lambda df, load_id: df.where(~is_expired)
    )
    return [
        directory
        for table in (*destination.tables.values(), destination.quarantine)
        for directory in table.leftovers()
    ]
