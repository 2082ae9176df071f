"""Cover for kids whose own volunteers have not confirmed for next Sunday."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import is_true, next_sunday
from ..functions.ranking import with_group_position

BACKUP_SUBJECT = "%d kids need a backup volunteer on %s"
NOBODY = "no confirmed volunteer"
# Kids per partial list when a session's proposals are assembled in two steps.
LINES_BLOCK = 1000


@dataclass
class BackupPlan:
    """``proposals``: a backup for each kid that needs one; ``sessions``: next Sunday's."""

    proposals: DataFrame
    sessions: DataFrame


def backup_assignments(sessions: DataFrame, rsvps: DataFrame, users: DataFrame, kids: DataFrame,
                       assignments: DataFrame, as_of) -> BackupPlan:
    """A backup for every kid without a confirmed volunteer of its own, with the sessions.

    The kids of a session are dealt to its confirmed volunteers from the lowest load up, as
    water fills a vessel: whoever gets a kid ends with at most one kid more than any other
    confirmed volunteer. The n-th kid's volunteer follows from n and the number of volunteers
    at each load, so no session is worked through kid by kid.
    """
    ses = sessions.filter(F.col("session_date") == next_sunday(as_of)).select(
        F.col("id").alias("session_id"), "chapter_id", "session_date")
    answers = rsvps.join(ses, "session_id", "left_semi").groupBy("session_id", "volunteer_id").agg(
        F.max_by("status", "id").alias("status")).filter("status = 'confirmed'")
    volunteers = users.filter((F.col("role") == "volunteer") & is_true(F.col("is_active"))).select(
        F.col("id").alias("volunteer_id"), "chapter_id")
    available = answers.join(volunteers, "volunteer_id").join(
        ses, ["session_id", "chapter_id"]).select("session_id", "chapter_id", "volunteer_id")
    active = kids.filter(is_true(F.col("is_active"))).join(
        ses.select("chapter_id").distinct(), "chapter_id", "left_semi").select(
        F.col("id").alias("kid_id"), "chapter_id")
    own = assignments.filter(is_true(F.col("is_active"))).select("volunteer_id", "kid_id").distinct().join(
        active, "kid_id")
    served = available.join(own, ["chapter_id", "volunteer_id"], "left")
    loads = served.groupBy("session_id", "volunteer_id").agg(F.count("kid_id").alias("load"))
    covered = served.filter("kid_id is not null").select("session_id", "kid_id").distinct()
    needy = active.join(ses, "chapter_id").join(covered, ["session_id", "kid_id"], "left_anti")

    # Per session and load: how many volunteers have at most that load, and how many kids it
    # takes to lift the ones below up to it.
    upto = Window.partitionBy("session_id").orderBy("load")
    steps = (loads.groupBy("session_id", "load").agg(F.count("*").alias("n"))
             .withColumn("volunteers", F.sum("n").over(upto))
             .withColumn("start", F.col("volunteers") * F.col("load")
                         - F.sum(F.col("n") * F.col("load")).over(upto)))
    levels = steps.groupBy("session_id").agg(
        F.sum("n").alias("available_volunteers"),
        F.sort_array(F.collect_list(F.struct("start", "volunteers"))).alias("levels"))
    kid_places = with_group_position(needy, "session_id", [F.col("kid_id")], "place")
    level = F.element_at(F.filter("levels", lambda x: x["start"] <= F.col("place")), -1)
    turn = kid_places.join(levels, "session_id", "left").withColumn("level", level).withColumn(
        "turn", F.when(F.col("levels").isNotNull(), F.pmod(
            F.col("place") - F.col("level.start"), F.col("level.volunteers"))))
    order = with_group_position(loads, "session_id", [F.col("load"), F.col("volunteer_id")], "turn")
    proposals = turn.join(order.select("session_id", "turn", F.col("volunteer_id").alias("backup")),
                          ["session_id", "turn"], "left").select(
        "session_id", "chapter_id", "kid_id",
        F.coalesce("available_volunteers", F.lit(0)).cast("bigint").alias("available_volunteers"),
        F.col("backup").alias("backup_volunteer_id"))
    return BackupPlan(proposals, ses)


def backup_alerts(proposals: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """One message per session with proposals and active coordinator of its chapter."""
    line = F.concat(F.lit("kid "), F.col("kid_id").cast("string"), F.lit(": "), F.coalesce(
        F.concat(F.lit("volunteer "), F.col("backup_volunteer_id").cast("string")), F.lit(NOBODY)))
    blocks = proposals.groupBy("session_id", F.floor(F.col("kid_id") / LINES_BLOCK).alias("block")).agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list(F.struct("kid_id", line.alias("line")))).alias("ls"))
    texts = blocks.select("session_id", "block", "n", F.array_join(F.col("ls")["line"], "; ").alias("text"))
    lists = texts.groupBy("session_id").agg(
        F.sum("n").alias("kid_count"), F.sort_array(F.collect_list(F.struct("block", "text"))).alias("ts"))
    coordinators = users.filter((F.col("role") == "coordinator") & is_true(F.col("is_active"))).select(
        F.col("id").alias("coordinator_id"), "chapter_id", F.col("email").alias("recipient"))
    return lists.join(sessions, "session_id").join(coordinators, "chapter_id").select(
        F.lit("backup_assignment").alias("type"), F.col("session_id").alias("ref_session_id"),
        "coordinator_id", "recipient", F.col("kid_count").cast("bigint").alias("kid_count"),
        F.format_string(BACKUP_SUBJECT, F.col("kid_count"),
                        F.date_format("session_date", "yyyy-MM-dd")).alias("subject"),
        F.concat(F.lit("Proposed backups: "), F.array_join(F.col("ts")["text"], "; ")).alias("body"))
