"""One numeric feature row per lead, from its chat behaviour and contact records.

The features describe what a lead did in the chat log: how much it and the
bot wrote, how much was real content, how often it came from an ad or named a
catalogue project, over how long, and how many contact phones it has. They
never look at bookings, so the same table can feed a model that predicts them.

Message copies (equal ``message_id``) are dropped first so that a re-delivered
message does not count twice. Everything is aggregated per ``lead_id`` with
partial aggregation on the map side, so a lead holding a large share of the
log sends one row per task into the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.text import has_content, is_sender
from ..functions.timecols import event_time, seconds_between
from .funnel import classify_messages
from .messages import distinct_messages, is_ad, lead_messages

FEATURES = ["msgs", "lead_msgs", "bot_msgs", "staff_msgs", "real_msgs", "ad_msgs",
            "mention_msgs", "timed_msgs", "span_days", "avg_len", "phones", "phone_records"]


def lead_features(messages: DataFrame, projects: DataFrame, prospects: DataFrame,
                  cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """``lead_id`` plus the :data:`FEATURES` (doubles, never null) for every message lead."""
    msgs = lead_messages(distinct_messages(messages))
    ts = event_time(F.col("sent_at"), F.col("created_at"))
    real = has_content(F.col("content"))
    lead = is_sender(F.col("sender_type"), cfg.lead_sender)
    bot = is_sender(F.col("sender_type"), cfg.bot_sender)
    chat = msgs.groupBy("lead_id").agg(
        F.count("*").alias("msgs"),
        F.count_if(lead).alias("lead_msgs"),
        F.count_if(bot).alias("bot_msgs"),
        F.count_if(~lead & ~bot & F.col("sender_type").isNotNull()).alias("staff_msgs"),
        F.count_if(real).alias("real_msgs"),
        F.count_if(is_ad(cfg)).alias("ad_msgs"),
        F.count(ts).alias("timed_msgs"),
        (seconds_between(F.min(ts), F.max(ts)).cast("double") / 86400).alias("span_days"),
        F.avg(F.length("content")).alias("avg_len"))
    mentions = (classify_messages(msgs, projects, None, cfg).groupBy("lead_id")
                .agg(F.count_if("is_mention").alias("mention_msgs")))
    phones = (prospects.filter(F.col("lead_id").isNotNull()).groupBy("lead_id")
              .agg(F.count("phone").alias("phones"), F.count("*").alias("phone_records")))
    joined = chat.join(mentions, "lead_id", "left").join(phones, "lead_id", "left")
    return joined.select("lead_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                      for c in FEATURES])
