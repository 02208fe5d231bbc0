"""Jobs on the event log of a shop's users.

Input columns: event_id, user_id, event_type, ts, value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.temporal import latest_earlier
from quarry.session import table

TOUCHES = ("click", "view")


def purchase_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the same user's latest earlier click or view, to
    which it is credited; a click wins over a view at the same instant."""
    events = table(spark, data_dir, "events")
    purchases = events.filter(F.col("event_type") == "purchase").select("event_id", "user_id", "ts", "value")
    touches = events.filter(F.col("event_type").isin(*TOUCHES)).select("user_id", "ts", F.col("ts").alias("touch_ts"), "event_type")
    return latest_earlier(purchases, touches, "user_id", "ts", {"touch_ts": "touch_ts", "event_type": "touch_type"})


PURCHASE_LAST_TOUCH_SQL = """
SELECT p.event_id, p.user_id, p.ts, p.value, t.ts AS touch_ts, t.event_type AS touch_type
FROM (SELECT * FROM events WHERE event_type = 'purchase') p
ASOF LEFT JOIN (SELECT user_id, ts, min(event_type) AS event_type FROM events
                WHERE event_type IN ('click', 'view') AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL) t
ON p.user_id = t.user_id AND p.ts > t.ts
"""
