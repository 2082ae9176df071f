"""Notification jobs as outbox tables: RSVP reminders, unconfirmed-volunteer alerts,
the weekly at-risk digest and donor impact cards, plus their audit log.

Nothing is sent from here; each job returns one row per message (recipient,
subject, body and the measures behind it) and the table changes the send would
make, so delivery is a separate, retryable step and a rerun can be checked for
repeats by joining on the message keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import is_true, next_sunday, ts_lit
from ..functions.ranking import with_global_position

# Default wording (subject templates) of the four message types.
REMINDER_SUBJECT = "Reminder: please RSVP for the session on %s"
UNCONFIRMED_SUBJECT = "%d volunteers still unconfirmed for %s"
DIGEST_SUBJECT = "Weekly digest: %d kids need attention"
IMPACT_SUBJECT = "Your gift made a difference, %s"


@dataclass
class ReminderResult:
    outbox: DataFrame
    rsvps: DataFrame
    counts: DataFrame


def rsvp_reminders(sessions: DataFrame, users: DataFrame, rsvps: DataFrame, as_of,
                   base_url: str = "https://example.org/sessions") -> ReminderResult:
    """Reminders for next Sunday's sessions to active chapter volunteers who have not
    confirmed or declined; also the RSVP table with the pending rows it creates and
    ``reminder_sent`` set, and the sent/skipped counts."""
    sun = next_sunday(as_of)
    ses = sessions.filter(F.col("session_date") == sun).select(
        F.col("id").alias("ref_session_id"), "chapter_id", "session_date")
    vols = users.filter((F.col("role") == "volunteer") & is_true(F.col("is_active"))).select(
        F.col("id").alias("volunteer_id"), "chapter_id", F.col("email").alias("recipient"))
    pairs = ses.join(vols, "chapter_id")
    answers = (rsvps.select(F.col("session_id").alias("ref_session_id"), "volunteer_id", "status")
               .groupBy("ref_session_id", "volunteer_id")
               .agg(F.bool_or(F.col("status").isin("confirmed", "declined")).alias("_answered"),
                    F.count(F.lit(1)).alias("_n")))
    j = pairs.join(answers, ["ref_session_id", "volunteer_id"], "left")
    due = j.filter(~is_true(F.col("_answered")))
    date_txt = F.date_format("session_date", "yyyy-MM-dd")
    outbox = due.select(
        F.lit("rsvp_reminder").alias("type"), "volunteer_id", "ref_session_id", "recipient",
        F.col("_n").isNotNull().alias("had_rsvp"),
        F.format_string(REMINDER_SUBJECT, date_txt).alias("subject"),
        F.format_string("Please let us know if you can come to the session on %s: %s/%d/rsvp",
                        date_txt, F.lit(base_url), F.col("ref_session_id")).alias("body"))
    reminded = due.select(F.col("ref_session_id").alias("session_id"), "volunteer_id",
                          F.col("_n").isNotNull().alias("_had"))
    flagged = (rsvps.join(reminded.select("session_id", "volunteer_id",
                                          F.lit(True).alias("_rem")),
                          ["session_id", "volunteer_id"], "left")
               .withColumn("reminder_sent", F.when(is_true(F.col("_rem")), F.lit(True))
                           .otherwise(F.col("reminder_sent"))).drop("_rem"))
    base = rsvps.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    missing = with_global_position(reminded.filter(~F.col("_had")),
                                   [F.col("session_id"), F.col("volunteer_id")], "_pos")
    new_rows = missing.select(
        (base + F.col("_pos")).cast("bigint").alias("id"),
        "session_id", "volunteer_id", F.lit("pending").alias("status"),
        F.lit(None).cast("timestamp").alias("responded_at"), F.lit(True).alias("reminder_sent"),
        ts_lit(as_of).alias("created_at"))
    counts = j.agg(F.count_if(~is_true(F.col("_answered"))).alias("sent"),
                   F.count_if(is_true(F.col("_answered"))).alias("skipped"))
    return ReminderResult(outbox, flagged.select(*rsvps.columns).unionByName(new_rows), counts)


def unconfirmed_alerts(sessions: DataFrame, rsvps: DataFrame, users: DataFrame,
                       assignments: DataFrame, as_of) -> DataFrame:
    """Per next-Sunday session with pending volunteers, one alert per active coordinator."""
    sun = next_sunday(as_of)
    ses = sessions.filter(F.col("session_date") == sun).select(
        F.col("id").alias("ref_session_id"), "chapter_id", "session_date")
    pending = (rsvps.filter(F.col("status") == "pending")
               .select(F.col("session_id").alias("ref_session_id"), "volunteer_id").distinct()
               .join(ses.select("ref_session_id"), "ref_session_id", "left_semi"))
    load = (assignments.filter(is_true(F.col("is_active"))).groupBy("volunteer_id")
            .agg(F.count(F.lit(1)).alias("_kids")))
    per = (pending.join(load, "volunteer_id", "left").groupBy("ref_session_id")
           .agg(F.count(F.lit(1)).alias("pending_volunteers"),
                F.coalesce(F.sum("_kids"), F.lit(0)).alias("kids_affected"),
                F.array_join(F.sort_array(F.collect_list("volunteer_id")).cast("array<string>"),
                             ",").alias("pending_ids")))
    coords = users.filter((F.col("role") == "coordinator") & is_true(F.col("is_active"))).select(
        F.col("id").alias("coordinator_id"), "chapter_id", F.col("email").alias("recipient"))
    j = per.join(ses, "ref_session_id").join(coords, "chapter_id")
    return j.select(
        F.lit("unconfirmed_alert").alias("type"), "ref_session_id", "coordinator_id", "recipient",
        F.col("pending_volunteers").cast("bigint"), F.col("kids_affected").cast("bigint"),
        "pending_ids",
        F.format_string(UNCONFIRMED_SUBJECT, F.col("pending_volunteers"),
                        F.date_format("session_date", "yyyy-MM-dd")).alias("subject"),
        F.format_string("Volunteers %s have not confirmed; %d kids may be without a tutor.",
                        F.col("pending_ids"), F.col("kids_affected")).alias("body"))


DIGEST_DEFAULT_REASON = "pattern flagged"
# Kids per partial list when a chapter's digest lines are assembled in two steps.
DIGEST_BLOCK = 1000


def at_risk_digest(chapters: DataFrame, kids: DataFrame, latest: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Per active chapter with flagged active kids, one digest per active coordinator.

    The kid lines are assembled in two steps (blocks of kid ids, then blocks in
    order) so no single aggregation buffers a whole large chapter's rows at once.
    """
    k = kids.filter(is_true(F.col("is_active"))).select(
        F.col("id").alias("kid_id"), "chapter_id", "name", "english_level", "math_level")
    flagged = k.join(latest.filter(is_true(F.col("at_risk"))).select("kid_id", "risk_reason"),
                     "kid_id")
    line = F.format_string("%s (%s/%s): %s", F.col("name"),
                           F.coalesce("english_level", F.lit("")),
                           F.coalesce("math_level", F.lit("")),
                           F.coalesce("risk_reason", F.lit(DIGEST_DEFAULT_REASON)))
    blocks = (flagged.withColumn("_b", F.floor(F.col("kid_id") / DIGEST_BLOCK))
              .groupBy("chapter_id", "_b")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.sort_array(F.collect_list(F.struct("kid_id", line.alias("l")))).alias("_ls")))
    blocks = blocks.select("chapter_id", "_b", "_n",
                           F.array_join(F.transform("_ls", lambda x: x["l"]), "; ").alias("_t"))
    per = (blocks.groupBy("chapter_id")
           .agg(F.sum("_n").alias("kid_count"),
                F.sort_array(F.collect_list(F.struct("_b", "_t"))).alias("_bs"))
           .select("chapter_id", "kid_count",
                   F.array_join(F.transform("_bs", lambda x: x["_t"]), "; ").alias("kid_lines")))
    ch = chapters.filter(is_true(F.col("is_active"))).select(F.col("id").alias("chapter_id"))
    coords = users.filter((F.col("role") == "coordinator") & is_true(F.col("is_active"))).select(
        F.col("id").alias("coordinator_id"), "chapter_id", F.col("email").alias("recipient"))
    j = per.join(ch, "chapter_id", "left_semi").join(coords, "chapter_id")
    return j.select("chapter_id", "coordinator_id", "recipient",
                    F.col("kid_count").cast("bigint"), "kid_lines",
                    F.lit("at_risk_digest").alias("type"),
                    F.format_string(DIGEST_SUBJECT, F.col("kid_count")).alias("subject"),
                    F.concat(F.lit("Kids flagged this week: "), F.col("kid_lines")).alias("body"))


@dataclass
class ImpactResult:
    cards: DataFrame
    donations: DataFrame
    items: DataFrame


def donor_impact_cards(items: DataFrame, donations: DataFrame, kids: DataFrame,
                       sessions: DataFrame, chapters: DataFrame) -> ImpactResult:
    """Impact cards for used items: the item's latest gift's donor, once.

    A card is due when that latest gift has an email and no card yet, and the kid,
    the session and its chapter exist. Returns the cards and the donation and item
    tables with the card marked sent and the item marked used, so a rerun on the
    updated tables sends nothing.
    """
    usage = items.filter(F.col("used_in_session").isNotNull() & F.col("kid_id").isNotNull()).select(
        F.col("id").alias("item_id"), "kid_id", F.col("used_in_session").alias("session_id"))
    last = (donations.filter(F.col("wishlist_item_id").isNotNull())
            .groupBy(F.col("wishlist_item_id").alias("item_id"))
            .agg(F.max_by(F.struct(F.col("id").alias("donation_id"), "donor_email", "donor_name",
                                   "impact_card_sent"),
                          F.struct("donated_at", "id")).alias("_d")))
    j = (usage.join(last, "item_id")
         .filter(F.col("_d.donor_email").isNotNull() & ~is_true(F.col("_d.impact_card_sent")))
         .join(kids.select(F.col("id").alias("kid_id"), F.col("name").alias("kid_name")), "kid_id")
         .join(sessions.select(F.col("id").alias("session_id"), "session_date",
                               F.col("chapter_id").alias("_ch")), "session_id")
         .join(chapters.select(F.col("id").alias("_ch"), F.col("name").alias("chapter_name")), "_ch"))
    cards = j.select(
        "item_id", F.col("_d.donation_id").alias("donation_id"),
        F.col("_d.donor_email").alias("recipient"),
        F.coalesce(F.col("_d.donor_name"), F.lit("Friend")).alias("donor_name"),
        "kid_id", "kid_name", "session_id", "session_date", "chapter_name")
    sent = cards.select(F.col("donation_id").alias("id"), F.lit(True).alias("_sent"))
    new_don = (donations.join(sent, "id", "left")
               .withColumn("impact_card_sent", F.when(is_true(F.col("_sent")), F.lit(True))
                           .otherwise(F.col("impact_card_sent"))).drop("_sent"))
    used = cards.select(F.col("item_id").alias("id"), F.lit(True).alias("_used"))
    new_items = (items.join(used, "id", "left")
                 .withColumn("status", F.when(is_true(F.col("_used")), F.lit("used"))
                             .otherwise(F.col("status"))).drop("_used"))
    return ImpactResult(cards, new_don.select(*donations.columns), new_items.select(*items.columns))


def impact_card_messages(cards: DataFrame) -> DataFrame:
    return cards.select(
        F.lit("impact_card").alias("type"), "recipient",
        F.format_string(IMPACT_SUBJECT, F.col("donor_name")).alias("subject"),
        F.format_string("Dear %s, your gift reached %s at the %s session of %s on %s.",
                        F.col("donor_name"), F.col("kid_name"), F.col("chapter_name"),
                        F.col("chapter_name"), F.date_format("session_date", "yyyy-MM-dd"))
        .alias("body"))


def notification_log(outboxes: list[DataFrame], as_of, limit: int | None = 50) -> DataFrame:
    """Audit rows of queued messages (200-character body preview), newest first."""
    rows = None
    for o in outboxes:
        r = o.select("type", "recipient", "subject", F.lit("queued").alias("status"),
                     F.substring("body", 1, 200).alias("body_preview"),
                     ts_lit(as_of).alias("created_at"))
        rows = r if rows is None else rows.unionByName(r)
    ordered = rows.orderBy(F.col("created_at").desc(), "type", "recipient", "subject")
    return ordered.limit(limit) if limit is not None else ordered


# Reference SQL (DuckDB, tables as views, AS_OF a UTC timestamp literal).
_NEXT_SUNDAY = ("((AS_OF at time zone 'UTC')::date + (7 - dayofweek((AS_OF at time zone 'UTC')::date))"
                "::int)")

UNCONFIRMED_ALERTS_SQL = """
with ns as (select id as ref_session_id, chapter_id from session_events
            where session_date = """ + _NEXT_SUNDAY + """),
pend as (select distinct r.session_id as ref_session_id, r.volunteer_id from session_rsvps r
         join ns on ns.ref_session_id = r.session_id where r.status = 'pending'),
load as (select volunteer_id, count(*) as n from volunteer_kid_assignments where is_active
         group by 1),
per as (select p.ref_session_id, count(*) as pv, coalesce(sum(l.n), 0) as ka,
          string_agg(p.volunteer_id::varchar, ',' order by p.volunteer_id) as ids
        from pend p left join load l using (volunteer_id) group by 1)
select 'unconfirmed_alert' as type, per.ref_session_id, u.id as coordinator_id, u.email as recipient,
  per.pv::bigint as pending_volunteers, per.ka::bigint as kids_affected, per.ids as pending_ids
from per join ns using (ref_session_id)
join users u on u.chapter_id = ns.chapter_id and u.role = 'coordinator' and u.is_active
"""

AT_RISK_DIGEST_SQL = """
with latest as (select * from (select *, row_number() over (partition by kid_id
    order by predicted_at desc, id desc) as rn from ml_predictions where predicted_at <= AS_OF)
    where rn = 1),
f as (select k.id as kid_id, k.chapter_id,
        k.name || ' (' || coalesce(k.english_level, '') || '/' || coalesce(k.math_level, '')
        || '): ' || coalesce(l.risk_reason, 'pattern flagged') as line
      from kids k join latest l on l.kid_id = k.id where k.is_active and l.at_risk),
per as (select chapter_id, count(*) as kid_count, string_agg(line, '; ' order by kid_id) as kid_lines
        from f group by 1)
select per.chapter_id, u.id as coordinator_id, u.email as recipient,
  per.kid_count::bigint as kid_count, per.kid_lines
from per join chapters c on c.id = per.chapter_id and c.is_active
join users u on u.chapter_id = per.chapter_id and u.role = 'coordinator' and u.is_active
"""

DONOR_IMPACT_CARDS_SQL = """
with u as (select id as item_id, kid_id, used_in_session as session_id from wishlist_items
           where used_in_session is not null and kid_id is not null),
ld as (select * from (select *, row_number() over (partition by wishlist_item_id
         order by donated_at desc nulls last, id desc) as rn
       from donations where wishlist_item_id is not null) where rn = 1)
select u.item_id, ld.id as donation_id, ld.donor_email as recipient,
  coalesce(ld.donor_name, 'Friend') as donor_name, u.kid_id, k.name as kid_name, u.session_id,
  s.session_date, c.name as chapter_name
from u join ld on ld.wishlist_item_id = u.item_id join kids k on k.id = u.kid_id
join session_events s on s.id = u.session_id join chapters c on c.id = s.chapter_id
where ld.donor_email is not null and ld.impact_card_sent is not true
"""

# Reference SQL for who receives a reminder (the wording is not part of it).
RSVP_REMINDER_RECIPIENTS_SQL = """
with ns as (select id as ref_session_id, chapter_id, session_date from session_events
            where session_date = """ + _NEXT_SUNDAY + """),
ans as (select session_id as ref_session_id, volunteer_id,
          bool_or(status in ('confirmed', 'declined')) as answered from session_rsvps group by 1, 2)
select 'rsvp_reminder' as type, u.id as volunteer_id, ns.ref_session_id, u.email as recipient,
  a.volunteer_id is not null as had_rsvp
from ns join users u on u.chapter_id = ns.chapter_id and u.role = 'volunteer' and u.is_active
left join ans a on a.ref_session_id = ns.ref_session_id and a.volunteer_id = u.id
where a.answered is not true
"""
