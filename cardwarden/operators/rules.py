"""The five fraud rules and the shape of their hits.

Every rule starts from owned transactions (transactions joined to their
card's profile, see :mod:`cardwarden.operators.owners`) and returns hits
``(event_dt, passport, fio, phone, event_code, event_type)``.

* Codes 1–3 are per-transaction predicates, evaluated together in a single
  pass over the owned rows (one scan, one join, no union of three scans).
* Code 4 looks at consecutive transactions of a passport at terminals in
  service; code 5 at four consecutive transactions of a card.  Both use the
  hot-key-safe :func:`cardwarden.operators.sequence.previous_rows`.

Gap tests come in two modes.  ``component`` (the warehouse's historical
behaviour) tests the hour or minute *field* of the gap, so 25:05:00 counts as
"at most one hour"; ``elapsed`` tests the real elapsed time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.columns import day_start, hour_component, minute_component, seconds_between
from cardwarden.operators.sequence import previous_rows
from cardwarden.schemas import EVENT_TYPES, HIT_COLUMNS

# Order of a card's or passport's transactions: time, id, then the other
# transaction columns, all ascending with nulls last.
SEQUENCE_ORDER = ["trans_date", "trans_id", "card_num", "oper_type", "amt", "oper_result", "terminal"]
TERMINAL_TIEBREAK = ["terminal_type", "terminal_city", "terminal_address"]
# The same order where a number stands for the terminal's columns, and where no two transactions share an id.
PLACED_ORDER = [*SEQUENCE_ORDER, "terminal_place"]
ID_ORDER = ["trans_date", "trans_id"]

COMPONENT = "component"
ELAPSED = "elapsed"


def event_type_of(code: Column) -> Column:
    """Report label of a rule code."""
    out = F.lit(None).cast("string")
    for c, label in sorted(EVENT_TYPES.items(), reverse=True):
        out = F.when(code == c, F.lit(label)).otherwise(out)
    return out


def tag_events(df: DataFrame, code: int, event_dt: str = "trans_date", passport: str = "passport_num",
               fio: str = "fio", phone: str = "phone", keep: Sequence[str] = ()) -> DataFrame:
    """Project rows into the common hit shape with a constant code and label, plus the columns in ``keep``."""
    return df.select(
        F.col(event_dt).cast("timestamp_ntz").alias("event_dt"),
        F.col(passport).alias("passport"),
        F.col(fio).alias("fio"),
        F.col(phone).alias("phone"),
        F.lit(code).cast("int").alias("event_code"),
        F.lit(EVENT_TYPES[code]).alias("event_type"),
        *keep,
    )


def _point_conditions(df: DataFrame) -> dict[int, Column]:
    ts = F.col("trans_date")
    conds = {
        2: ts >= day_start("passport_valid_to"),
        3: ts >= day_start("valid_to"),
    }
    if "listed_dt" in df.columns:
        conds[1] = ts >= day_start("listed_dt")
    return conds


def point_rule_hits(owned: DataFrame, codes=(1, 2, 3), keep: Sequence[str] = ()) -> DataFrame:
    """Hits of the per-transaction rules in one pass.

    1: on or after the passport's blacklisting day; 2: on or after the
    passport's expiry day; 3: on or after the account contract's end day.
    A null date never matches; ``oper_result`` is ignored.  A transaction
    hitting several rules gives one hit per rule.
    """
    conds = _point_conditions(owned)
    codes = [c for c in codes if c in conds]
    if len(codes) == 1:
        return tag_events(owned.where(conds[codes[0]]), codes[0], keep=keep)
    flags = F.array(*[F.when(conds[c], F.lit(c)) for c in codes])
    hits = owned.select(
        "trans_date", "passport_num", "fio", "phone", *keep,
        F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("event_code"),
    )
    return hits.select(
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        F.col("event_code").cast("int"),
        event_type_of(F.col("event_code")).alias("event_type"),
        *keep,
    )


def fraud_blacklisted_passport(owned: DataFrame) -> DataFrame:
    """Code 1: transactions on or after the passport's listing day (needs ``listed_dt``)."""
    return point_rule_hits(owned, (1,))


def fraud_expired_passport(owned: DataFrame) -> DataFrame:
    """Code 2: transactions on or after the holder's passport expiry day."""
    return point_rule_hits(owned, (2,))


def fraud_invalid_contract(owned: DataFrame) -> DataFrame:
    """Code 3: transactions on or after the account contract's end day."""
    return point_rule_hits(owned, (3,))


def _is_hop(earlier: Column, city: Column, gap: str) -> Column:
    """Whether a row is a hop from the row before it, of that time and city."""
    gap_s = seconds_between(earlier, F.col("trans_date"))
    return (city != F.col("terminal_city")) & (hour_component(gap_s) <= 1 if gap == COMPONENT else gap_s <= 3600)


def city_hops(owned_at_terminals: DataFrame, gap: str = COMPONENT, chunks: DataFrame | None = None,
              key: str = "passport_num", keep: Sequence[str] = (), context: Sequence[str] = (), tasks: int | None = None,
              order: Sequence[str] = (*SEQUENCE_ORDER, *TERMINAL_TIEBREAK), made: dict[str, Column] | None = None) -> DataFrame:
    """Every adjacent pair of one passport's transactions in different cities.

    The input is owned transactions joined to terminals in service (rows at
    unknown terminals are already gone, so their neighbours are adjacent).
    A pair hits when the cities differ (exact text; a null never differs) and
    the gap's hour component is at most 1 (``component``) or the gap is at
    most one hour (``elapsed``).  Returns the second row's time with the
    first row's passport, name and phone.

    ``key`` may name a finer sequence than the passport, such as a passport on
    one day of a replay; ``keep`` names columns to carry along, and ``context``
    columns whose earlier values ``keep`` may name (``prev_<column>_1``).
    ``order`` may be a shorter one with the same effect; ``made`` is that of
    :func:`~cardwarden.operators.sequence.previous_rows`.
    """
    seq = previous_rows(
        owned_at_terminals,
        key=key,
        order=order,
        columns=["trans_date", "terminal_city", "fio", "phone", *context],
        depth=1,
        chunks=chunks,
        tasks=tasks,
        made=made,
    )
    hops = seq.where(_is_hop(F.col("prev_trans_date_1"), F.col("prev_terminal_city_1"), gap))
    return tag_events(hops, 4, fio="prev_fio_1", phone="prev_phone_1", keep=keep)


def city_hops_by_report(rows: DataFrame, gap: str, depth: int, chunks: DataFrame | None = None) -> DataFrame:
    """The hops of every client, each with the reports that see it, where a report sees only some of the rows.

    Reports have numbers; those from ``since`` to before ``until`` see a row.
    Its predecessor in a report is the nearest earlier row that the report
    sees, looked for among ``depth`` rows.  Returns hits with ``since``,
    ``until`` and ``settled``, the earliest hit of each such stretch; where the
    predecessor lies further back, a row with only the passport and ``settled`` false.
    No report sees two rows with one transaction id.
    """
    row = F.struct("trans_date", "terminal_city", "fio", "phone", "since", "until")
    seq = previous_rows(rows, "passport_num", ID_ORDER, ["_row"], depth, chunks=chunks, made={"_row": row})
    before = [F.col(f"prev__row_{k}") for k in range(1, depth + 1)]
    nearest = before[0]
    hop = [F.coalesce(_is_hop(b["trans_date"], b["terminal_city"], gap), F.lit(False)) for b in before]
    # Most rows have the same predecessor in all reports that see them.
    constant = F.coalesce((nearest["since"] <= F.col("since")) & (nearest["until"] >= F.col("until")), nearest.isNull())
    look = F.array(*[F.struct(b["since"].alias("since"), b["until"].alias("until"), b["fio"].alias("fio"), b["phone"].alias("phone"),
                              h.alias("hop"), b.isNull().alias("none")) for b, h in zip(before, hop)])

    def stretch(since: Column, until: Column, fio: Column, phone: Column, settled: Column) -> Column:
        return F.struct(since.alias("since"), until.alias("until"), fio.alias("fio"), phone.alias("phone"), settled.alias("settled"))

    def predecessor(report: Column) -> Column:
        found = F.get(F.filter("_look", lambda b: b["none"] | ((b["since"] <= report) & (b["until"] > report))), F.lit(0))
        return F.struct(report.alias("report"), found.alias("row"))

    found = F.filter(F.transform(F.sequence("since", F.col("until") - 1), predecessor), lambda p: p["row"].isNull() | p["row"]["hop"])
    varying = F.transform(found, lambda p: stretch(p["report"], p["report"] + 1, p["row"]["fio"], p["row"]["phone"], p["row"].isNotNull()))
    always = F.array(stretch(F.col("since"), F.col("until"), F.col("_look")[0]["fio"], F.col("_look")[0]["phone"], F.lit(True)))
    nearby = seq.where(~constant | hop[0]).select("trans_date", "passport_num", "since", "until", constant.alias("_constant"), look.alias("_look"))
    hits = nearby.select("trans_date", "passport_num", F.explode(F.when(F.col("_constant"), always).otherwise(varying)).alias("_at"))
    return hits.groupBy(F.col("passport_num").alias("passport"), "_at.fio", "_at.phone", "_at.since", "_at.until", "_at.settled").agg(
        F.min("trans_date").alias("event_dt"))


def fraud_city_hop(owned_at_terminals: DataFrame, gap: str = COMPONENT, first_only: bool = True,
                   chunks: DataFrame | None = None, key: str = "passport_num", keep: Sequence[str] = (), tasks: int | None = None,
                   order: Sequence[str] = (*SEQUENCE_ORDER, *TERMINAL_TIEBREAK)) -> DataFrame:
    """Code 4: per (passport, fio, phone) of the first row, the earliest hop.

    With ``first_only=False`` every hop is reported.  ``key``, ``keep`` and
    ``order`` are those of :func:`city_hops`; hops are told apart by the kept columns too.
    """
    hops = city_hops(owned_at_terminals, gap, chunks, key, keep, tasks=tasks, order=order)
    if not first_only:
        return hops
    first = hops.groupBy("passport", "fio", "phone", *keep).agg(F.min("event_dt").alias("event_dt"))
    return first.select(
        "event_dt", "passport", "fio", "phone",
        F.lit(4).cast("int").alias("event_code"),
        F.lit(EVENT_TYPES[4]).alias("event_type"),
        *keep,
    )


def fraud_amount_guessing(owned: DataFrame, gap: str = COMPONENT, chunks: DataFrame | None = None,
                          key: str = "card_num", keep: Sequence[str] = (), context: Sequence[str] = ()) -> DataFrame:
    """Code 5: three rejected attempts with falling amounts, then a success.

    Per card, row r hits when its three predecessors p3, p2, p1 are all
    REJECT, r is SUCCESS, amounts fall strictly p3 > p2 > p1 > r (none null),
    r is a WITHDRAW or PAYMENT (the predecessors' types do not matter), and
    every gap has minute component at most 20 (``component``) or is at most
    20 minutes (``elapsed``).  ``key``, ``keep`` and ``context`` are those of
    :func:`city_hops`, with three earlier rows.
    """
    return tag_events(guessed_amounts(owned, gap, chunks, key, context), 5, keep=keep)


def guessed_amounts(txns: DataFrame, gap: str = COMPONENT, chunks: DataFrame | None = None, key: str = "card_num",
                    context: Sequence[str] = (), tasks: int | None = None, order: Sequence[str] = SEQUENCE_ORDER,
                    made: dict[str, Column] | None = None) -> DataFrame:
    """The transactions that end a run of code 5, with the columns of their three predecessors; owners are not needed."""
    seq = previous_rows(
        txns,
        key=key,
        order=order,
        columns=["amt", "trans_date", "oper_result", *context],
        depth=3,
        chunks=chunks,
        tasks=tasks,
        made=made,
    )

    attempts = [F.struct(*[F.col(f"prev_{c}_{k}").alias(c) for c in ("amt", "trans_date", "oper_result")]) for k in (1, 2, 3)]
    return seq.where(_ends_guessing() & _guessed(attempts, gap))


def _ends_guessing() -> Column:
    """Whether a row can be the success at the end of a run, by itself."""
    return (F.col("oper_result") == F.lit("SUCCESS")) & F.col("oper_type").isin("WITHDRAW", "PAYMENT")


def _guessed(attempts: Sequence[Column], gap: str) -> Column:
    """Whether three earlier rows, nearest first, are rejected attempts that lead up to a row."""
    def near(earlier: Column, later: Column) -> Column:
        g = seconds_between(earlier, later)
        return minute_component(g) <= 20 if gap == COMPONENT else g <= 1200

    one, two, three = attempts
    rejected = reduce(lambda a, b: a & b, [p["oper_result"] == F.lit("REJECT") for p in attempts])
    falling = (three["amt"] > two["amt"]) & (two["amt"] > one["amt"]) & (one["amt"] > F.col("amt"))
    return (rejected & falling & near(three["trans_date"], two["trans_date"]) & near(two["trans_date"], one["trans_date"])
            & near(one["trans_date"], F.col("trans_date")))


def guesses_by_report(rows: DataFrame, gap: str, depth: int, chunks: DataFrame | None = None) -> DataFrame:
    """Code 5 in many reports from one ordered pass, where a report sees the rows stored by then.

    Report ``since`` is the first to see a row, by number.  A late row changes
    the predecessors of the rows after it from its own report on, so a row is
    judged in its first report and in those of late rows shortly before it.
    The three predecessors are looked for among ``depth`` rows, three or more.
    Returns runs with a row that is new in the report, as ``trans_date``,
    ``card_num``, ``report`` and ``settled``, which is false where a
    predecessor may lie further back.  No two rows share a transaction id.
    """
    row = F.struct("amt", "trans_date", "oper_result", "since")
    seq = previous_rows(rows, "card_num", ID_ORDER, ["_row"], depth, chunks=chunks, made={"_row": row})
    before = [F.col(f"prev__row_{k}") for k in range(1, depth + 1)]
    on_time = reduce(lambda a, b: a & b, [F.coalesce(b["since"] <= F.col("since"), F.lit(True)) for b in before[:3]])
    late = F.transform(F.filter("_look", lambda b: b["since"] > F.col("since")), lambda b: b["since"])

    def seen_by(report: Column) -> Column:
        return F.struct(report.alias("report"), F.slice(F.filter("_look", lambda b: b.isNull() | (b["since"] <= report)), 1, 3).alias("rows"))

    ends = seq.where(_ends_guessing() & (~on_time | _guessed(before[:3], gap))).select("trans_date", "card_num", "amt", "since", F.array(*before).alias("_look"))
    judged = ends.select("trans_date", "card_num", "amt", "since", F.explode(
        F.transform(F.array_distinct(F.concat(F.array("since"), late)), seen_by)).alias("_at")).select(
        "trans_date", "card_num", "amt", "since", "_at.report", "_at.rows", *[F.get("_at.rows", F.lit(k)).alias(f"_{k}") for k in range(3)])
    new = F.greatest("since", *[f"_{k}.since" for k in range(3)]) == F.col("report")
    open_end = (F.size("rows") < 3) & F.forall("rows", lambda b: F.coalesce(b["oper_result"] == "REJECT", F.lit(False)))
    return judged.where(open_end | (new & _guessed([F.col(f"_{k}") for k in range(3)], gap))).select("trans_date", "card_num", "report", (~open_end).alias("settled"))


def union_hits(*hits: DataFrame) -> DataFrame:
    """Bag union of hit sets; nothing is deduplicated."""
    out = hits[0].select(*HIT_COLUMNS)
    for h in hits[1:]:
        out = out.unionByName(h.select(*HIT_COLUMNS))
    return out
