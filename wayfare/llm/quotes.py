"""Conversations rebuilt from messages that quote each other.

Mail and forum exports hold messages whose lines repeat earlier ones behind ``>``
marks, one for each level. A quote repeats the message it answers, often only in part:
people trim it and write between its lines. So passages are hashed as a whole and by
paragraphs, lines and pairs of lines, and joining the hashes of quotes to those of all
messages' own words tells what each message replies to.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.columns import unused_names
from wayfare.sources.store import new_folder

# In all patterns, only \n ends a line (flag d).
_SPACED_MARKS = r"(?md)[ \t]+(?=>)(?<=^[ \t>]{0,200})"
#: Lines with equally many marks; the possessive repeat keeps long runs off the stack.
_RUN = r"(?md)^(>*)(?!>).*(?:\n\1(?!>).*)*+"


def passages(text: Column) -> Column:
    """The runs of lines of one quote level, in order: ``level`` (0 if not quoted) and ``body``."""
    plain = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), "\r\n", "\n"), _SPACED_MARKS, "")
    return F.transform(F.regexp_extract_all(plain, F.lit(_RUN), F.lit(0)), lambda run: F.struct(
        F.length(F.regexp_extract(run, "^>*", 0)).alias("level"), F.regexp_replace(run, "(?md)^>+ ?", "").alias("body")))


def part_hashes(passages: DataFrame) -> DataFrame:
    """``passages`` with, instead of ``body``, a row for the ``hash`` of each part of it.

    Parts are the whole body, its paragraphs, its lines and any two lines in a row. Case,
    white space and, but for single lines, how lines were broken make no difference.
    """
    others = [c for c in passages.columns if c != "body"]
    spaced = F.regexp_replace(F.regexp_replace("body", r"[^\S\n]+", " "), r" ?\n ?", "\n")
    lines = F.filter(F.split("plain", "\n"), lambda x: x != "")
    paragraphs = F.transform(F.split("plain", r"\n{2,}"), lambda x: F.translate(x, "\n", " "))
    pairs = F.zip_with("lines", F.slice("lines", F.lit(2), F.size("lines")), lambda x, y: F.concat(x, F.lit(" "), y))
    parts = F.concat(F.array(F.array_join("lines", " ")), "paragraphs", "lines", F.filter(pairs, lambda x: x.isNotNull()))
    return passages.select(*others, F.lower(F.trim(F.regexp_replace(spaced, r"^\n+|\n+$", ""))).alias("plain")).where("plain != ''") \
        .select(*others, lines.alias("lines"), paragraphs.alias("paragraphs")) \
        .select(*others, F.explode(F.array_distinct(F.transform(parts, lambda x: F.xxhash64(x)))).alias("hash"))


def reply_threads(messages: DataFrame, group: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` without their quotes, each with the message it answers.

    Within one ``group`` (a mailbox, list or subject) the parts of a quote are looked
    for in the own words of earlier messages, by ``order``; of equal ones the first is
    meant. A message answers the least deeply quoted message it holds. Where parts of
    such a quote stand in different messages, those that the fewest messages have
    decide, as greetings and signatures recur; then the most parts, then the latest
    message. Added columns: ``replies_to`` (the ``order`` of the answered
    message, null if there is none), ``thread`` (that of the first message of the
    thread), ``depth`` (replies before this one) and ``own_text``. Sorted by
    ``group``, ``thread``, ``depth`` and ``order``, a thread reads from each message
    to its answers.

    Null texts are empty. Messages with a null ``group`` or ``order`` quote nothing,
    and messages with equal ones are taken as one where they are quoted. Columns with
    the names of the new ones are replaced.
    """
    spark, folder = messages.sparkSession, new_folder(messages.sparkSession, "threads")
    parts = messages.where(F.col(group).isNotNull() & F.col(order).isNotNull()) \
        .select(F.col(group).alias("group"), F.col(order).alias("at"), F.inline(passages(F.col(text))))
    parts = part_hashes(parts).distinct()
    own = parts.where("level = 0").groupBy("group", "hash").agg(F.min("at").alias("source"), F.count("*").alias("holders"))
    answered = parts.where("level > 0").join(own, ["group", "hash"]).where("source < at") \
        .groupBy("group", "at", "level", "holders", "source").agg(F.count("*").alias("parts")) \
        .groupBy("group", "at").agg(F.max(F.struct(-F.col("level"), -F.col("holders"), "parts", "source"))["source"].alias("source"))

    # Each message looks at what the message above it has found, so every round doubles the
    # distance. Messages whose thread is known rest.
    answered.select("group", "at", F.col("source").alias("replies_to"), F.col("source").alias("top"), F.lit(1).alias("depth"),
                    F.lit(False).alias("known")).write.parquet(f"{folder}/0")
    rounds = [f"{folder}/0"]
    while not (searching := spark.read.parquet(rounds[-1]).where("not known")).isEmpty():
        above = spark.read.parquet(*rounds).where("known").union(searching).select(
            "group", F.col("at").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("known").alias("ends"))
        searching.join(above, ["group", "top"], "left").select(
            "group", "at", "replies_to", F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("ends", F.lit(True)).alias("known")) \
            .write.parquet(f"{folder}/{len(rounds)}")
        rounds.append(f"{folder}/{len(rounds)}")
    links = spark.read.parquet(*rounds).where("known")

    names = unused_names(messages, "group", "at", "replies_to", "top", "depth")
    of, at, replies_to, top, depth = names
    links = links.select("group", "at", "replies_to", "top", "depth").toDF(*names)
    own_text = F.trim(F.array_join(F.transform(F.filter(passages(F.col(text)), lambda x: x["level"] == 0), lambda x: x["body"]), "\n"))
    return messages.join(links, (F.col(group) == F.col(of)) & (F.col(order) == F.col(at)), "left").select(
        *(messages[c] for c in messages.columns if c not in ("replies_to", "thread", "depth", "own_text")), F.col(replies_to).alias("replies_to"),
        F.coalesce(top, messages[order]).alias("thread"), F.coalesce(depth, F.lit(0)).alias("depth"), own_text.alias("own_text"))
