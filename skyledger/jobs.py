"""Runnable jobs: one function per query, each taking ``(spark, raw_dir)`` and returning a DataFrame.

``raw_dir`` is the folder holding the raw feeds (``raw_flight_booking.parquet`` and the others). Report
jobs return lazy DataFrames planned from the raw scans to the result. Load jobs (silver and gold
tables, the warehouse refresh, streams) write their tables under a fresh folder inside the session's
shared checkpoint folder and return what the table holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.context import new_run_dir
from skyledger.operators import loads
from skyledger.operators.graph import shortest_hops
from skyledger.plans import customers, disruptions, flights, gold, models, pricing, quality, rates, reports, silver
from skyledger.plans.views import WarehouseViews
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.feeds import RawFeeds, source_files
from skyledger.sources.files import stream_parquet
from skyledger.streaming import landing, state


def _views(spark: SparkSession, raw_dir: str) -> WarehouseViews:
    return WarehouseViews(spark, raw_dir)


def _priced(v: WarehouseViews) -> DataFrame:
    return pricing.with_converted_price(v.bookings_detail, v.rates)


# ------------------------------------------------------------------------------------ silver tables

def silver_payments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append raw payment batches to the silver payments table (malformed payloads quarantined)."""
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, "silver-payments"))
    wh.load_silver_payments()
    return wh.read("silver_payments")


def _streamed_silver_job(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, name.replace("_", "-")))
    wh.load_streamed_silver(name)
    return wh.read(name)


def silver_coin_change_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append the daily rate feed, as shekels per USD and EUR, to the silver rates table."""
    return _streamed_silver_job(spark, raw_dir, "silver_coin_change")


def silver_check_in_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append landed check-ins, keyed by flight with a check-in time, to the silver check-in table."""
    return _streamed_silver_job(spark, raw_dir, "silver_check_in")


def silver_updates_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append landed status events, keyed and typed, to the silver updates table."""
    return _streamed_silver_job(spark, raw_dir, "silver_updates")


def silver_flight_booking_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver bookings table (the paid currency comes from the typed raw payments)."""
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, "silver-bookings"))
    wh.load_silver_bookings(silver.silver_payments(wh.raw.payments))
    return wh.read("silver_flight_booking")


def silver_flight_schedule_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the conformed, de-duplicated silver schedule table."""
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, "silver-schedule"))
    wh.load_silver_schedule()
    return wh.read("silver_flight_schedule")


def silver_flights_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver flights table with booked seats per flight (silver bookings rebuilt first)."""
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, "silver-flights"))
    wh.load_silver_bookings(silver.silver_payments(wh.raw.payments))
    wh.load_silver_flights()
    return wh.read("silver_flights")


def legacy_key_bookings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver bookings keyed as older loads keyed them (day-first dates hashed with a time suffix)."""
    v = WarehouseViews(spark, raw_dir, legacy_key=True)
    return v.bookings


# -------------------------------------------------------------------------------------- gold tables

def _snapshot_job(spark: SparkSession, raw_dir: str, gold_name: str, load_silver) -> DataFrame:
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, gold_name.replace("_", "-")))
    load_silver(wh)
    wh.load_snapshot(gold_name)
    return wh.read(gold_name)


def gold_payments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Overwrite the gold payments table with a snapshot of silver payments."""
    return _snapshot_job(spark, raw_dir, "gold_payments", lambda wh: wh.load_silver_payments())


def gold_coin_change_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Overwrite the gold rates table with a snapshot of silver rates."""
    return _snapshot_job(spark, raw_dir, "gold_coin_change", lambda wh: wh.load_streamed_silver("silver_coin_change"))


def gold_updates_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Overwrite the gold updates table with a snapshot of silver updates."""
    return _snapshot_job(spark, raw_dir, "gold_updates", lambda wh: wh.load_streamed_silver("silver_updates"))


def gold_flights_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the current state of every scheduled flight into a new gold flights table."""
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, "gold-flights"))
    wh.merge("gold_flights", _views(spark, raw_dir).gold_flights)
    return wh.read("gold_flights")


def gold_booking_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge booking facts into a new gold bookings table; non-integer check-in ids are quarantined."""
    v = _views(spark, raw_dir)
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, "gold-booking"))
    loads.load_replace(gold.check_in_quarantine(v.check_ins), wh.quarantine_path("silver_check_in"))
    wh.merge_gold_booking(v.gold_booking, incremental=False)
    return wh.read("gold_booking")


def gold_booking_one_row(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold bookings with one row per booking: latest version, latest check-in, one rate per day and
    the flight's earliest-departing row, merged into a one-row-per-booking table."""
    v = _views(spark, raw_dir)
    bookings = quality.deduplicate_bookings(v.raw.bookings, v.payments)
    check_ins = quality.latest_check_in_per_booking(v.check_ins)
    one_rate = pricing.daily_rates(v.rates)
    first_flight = (
        v.gold_flights.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.min(F.struct("departure_date", "destination_airport")).alias("_f"))
        .select("flight_id", F.col("_f.departure_date").alias("departure_date"), F.col("_f.destination_airport").alias("destination_airport"))
    )
    facts = gold.gold_booking(
        bookings,
        check_ins.select(F.col("booking_id").cast("string").alias("booking_id"), "check_in_date"),
        one_rate,
        v.payments,
        first_flight,
    )
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, "gold-booking-one-row"))
    wh.merge_gold_booking(facts, incremental=False)
    return wh.read("gold_booking")


def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run every silver and gold load in dependency order and report each table's row count."""
    wh = Warehouse(spark, raw_dir, new_run_dir(spark, "warehouse"))
    return wh.refresh()


def warehouse_from_topics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the topics, load every table with the landed check-ins and updates, and return the gold bookings with
    figures of their flight."""
    root = new_run_dir(spark, "warehouse-from-topics")
    _land(spark, raw_dir, root)
    wh = Warehouse(spark, raw_dir, root, landing.landed_feeds(f"{root}/landed"))
    wh.refresh()
    return wh.bookings_with_flight()


def warehouse_from_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every table from feeds in their sources' file formats, and return the gold bookings with figures of their
    flight."""
    wh = Warehouse(spark, source_dir, new_run_dir(spark, "warehouse-from-files"), source_files(source_dir))
    wh.refresh()
    return wh.bookings_with_flight()


# ---------------------------------------------------------------------------------- gold reports

def booking_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Any ten gold booking rows, for a quick look at the table."""
    return reports.booking_preview(_views(spark, raw_dir).gold_booking)


def revenue_by_destination(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shekel revenue per scheduled destination over gold bookings, highest first, NULL destination kept."""
    return reports.revenue_by_destination(_views(spark, raw_dir).gold_booking)


def revenue_known_destinations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per destination without unknown destinations or revenues, for charting."""
    return reports.revenue_known_destinations(_views(spark, raw_dir).gold_booking)


def avg_price_ils(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average gold booking price in shekels, two places."""
    return reports.avg_price_ils(_views(spark, raw_dir).gold_booking)


def avg_days_before_trip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average days from booking to check-in over gold bookings that checked in."""
    return reports.avg_days_before_trip(_views(spark, raw_dir).gold_booking)


def payment_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of gold booking rows per payment count, zero included, ascending."""
    return reports.payment_distribution(_views(spark, raw_dir).gold_booking)


def gold_booking_fanout(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings held on several gold rows, with the input row counts that cause the fan-out."""
    v = _views(spark, raw_dir)
    return quality.gold_booking_fanout(v.gold_booking, v.bookings, v.check_ins, v.rates, v.gold_flights)


# -------------------------------------------------------------------------------- booking reports

def revenue_by_airline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings, passengers and shekel revenue per airline of the booked, scheduled flight."""
    v = _views(spark, raw_dir)
    return reports.revenue_by_airline(_priced(v), v.schedule)


def revenue_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings, passengers and shekel revenue per booking month, each booking row once."""
    return reports.revenue_by_month(_priced(_views(spark, raw_dir)))


def revenue_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings, passengers, shekel revenue and average converted price per cleaned flight number."""
    return reports.revenue_by_route(_priced(_views(spark, raw_dir)))


def top_destinations_by_passengers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten booking destinations with most passengers, ranked."""
    return reports.top_destinations_by_passengers(_views(spark, raw_dir).bookings)


def busiest_departure_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The twenty departure days with most booked passengers, ranked."""
    return reports.busiest_departure_days(_views(spark, raw_dir).bookings_detail)


def booking_lead_time_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings per bucket of days from booking to the flight's earliest scheduled departure."""
    v = _views(spark, raw_dir)
    return reports.booking_lead_time_histogram(v.bookings, v.scheduled_departure)


def checkin_hour_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check-ins per whole hour before the flight's earliest scheduled departure."""
    v = _views(spark, raw_dir)
    return reports.checkin_hour_histogram(v.check_ins, v.scheduled_departure)


def destination_monthly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Passengers per destination and departure month with the previous month's figure."""
    return reports.destination_monthly_trend(_views(spark, raw_dir).bookings_detail)


def rolling_7day_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily shekel revenue per destination with a trailing seven-day total."""
    return reports.rolling_7day_revenue(_priced(_views(spark, raw_dir)))


def cancelled_flight_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings, passengers and revenue on flights ever reported cancelled."""
    v = _views(spark, raw_dir)
    return reports.cancelled_flight_revenue(_priced(v), v.updates)


def booking_rate_asof(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each booking converted at the latest usable rate on or before its booking day."""
    v = _views(spark, raw_dir)
    return reports.booking_rate_asof(pricing.with_asof_price(v.bookings, v.rates))


def foreign_revenue_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Foreign-currency booked totals per month and currency, with their shekel value."""
    v = _views(spark, raw_dir)
    return reports.foreign_revenue_exposure(pricing.with_asof_price(v.bookings, v.rates))


def price_outliers_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings whose per-passenger price is over three standard deviations from the route mean."""
    from skyledger.plans.routes import price_outliers_by_route as outliers

    return outliers(_priced(_views(spark, raw_dir)))


def approx_price_quantiles_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile per-passenger price per route."""
    from skyledger.plans.routes import approx_price_quantiles_by_route as quantiles

    return quantiles(_priced(_views(spark, raw_dir)))


def approx_heavy_routes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Routes carrying at least one percent of all bookings, with their counts."""
    from skyledger.plans.routes import heavy_routes

    return heavy_routes(_views(spark, raw_dir).bookings_detail)


# ---------------------------------------------------------------------------------------- customers

def top_users_by_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The hundred customers with the greatest shekel spend, ranked."""
    return customers.top_users_by_spend(_priced(_views(spark, raw_dir)))


def user_booking_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One profile row per customer: bookings, passengers, spend, first/last booking, favourite destination."""
    return customers.user_booking_summary(_priced(_views(spark, raw_dir)))


def user_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly first-booking cohorts and the share booking again k months later."""
    return customers.user_cohort_retention(_views(spark, raw_dir).bookings)


def repeat_route_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers with at least three distinct flights on one route."""
    return customers.repeat_route_customers(_views(spark, raw_dir).bookings_detail)


def approx_distinct_users_by_destination(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct customers per booking destination (mergeable sketches)."""
    return customers.approx_distinct_users_by_destination(_views(spark, raw_dir).bookings)


def stratified_booking_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A reproducible one-percent sample of silver bookings, every destination at the same rate."""
    return customers.stratified_booking_sample(_views(spark, raw_dir).bookings)


# ------------------------------------------------------------------------------------------- flights

def flight_fuel_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Largest fuel cost (litres times price per litre) per flight with operating figures."""
    return flights.flight_fuel_cost(_views(spark, raw_dir).flights)


def flight_load_factor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Booked passengers against aircraft capacity per flight with operating figures."""
    v = _views(spark, raw_dir)
    return flights.flight_load_factor(v.raw.flights, v.bookings)


def overbooked_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights with more booked passengers than seats."""
    v = _views(spark, raw_dir)
    return flights.overbooked_flights(flights.flight_load_factor(v.raw.flights, v.bookings))


def flight_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shekel booking revenue minus fuel cost per scheduled flight."""
    v = _views(spark, raw_dir)
    return flights.flight_margin(v.schedule, _priced(v), flights.flight_fuel_cost(v.flights))


def flight_delay_minutes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Announced delay of each scheduled flight from its latest status update."""
    v = _views(spark, raw_dir)
    return flights.flight_delay_minutes(v.scheduled_departure, v.updates)


def on_time_rate_by_airline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each airline's updated flights delayed by at most fifteen minutes."""
    v = _views(spark, raw_dir)
    return flights.on_time_rate_by_airline(flights.flight_delay_minutes(v.scheduled_departure, v.updates), v.schedule)


def checkin_rate_per_flight(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each scheduled flight's bookings that checked in."""
    v = _views(spark, raw_dir)
    return flights.checkin_rate_per_flight(v.schedule, v.bookings, v.check_ins)


def no_show_bookings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings on flights departed before the latest booking time that never checked in."""
    v = _views(spark, raw_dir)
    return flights.no_show_bookings(v.bookings, v.scheduled_departure, v.check_ins)


def status_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ordered status history of every flight that received updates."""
    return flights.status_timeline(_views(spark, raw_dir).updates)


def flights_missing_operations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scheduled flights without an operating-figures row."""
    v = _views(spark, raw_dir)
    return flights.flights_missing_operations(v.schedule, v.flights)


def schedule_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights whose cleaned schedule still holds several differing rows."""
    return flights.schedule_conflicts(_views(spark, raw_dir).schedule)


def schedule_destination_backfill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Schedule rows with an unknown destination filled from the flight's bookings."""
    v = _views(spark, raw_dir)
    return flights.schedule_destination_backfill(v.schedule, v.bookings)


def airport_reachability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fewest flights between airports along the schedule's routes (breadth-first, one join per hop)."""
    s = _views(spark, raw_dir).schedule
    usable = ~F.col("departure_airport").isin("UNKNOWN", "") & ~F.col("destination_airport").isin("UNKNOWN", "")
    edges = s.where(usable).select(F.col("departure_airport").alias("src"), F.col("destination_airport").alias("dst"))
    return shortest_hops(edges)


# --------------------------------------------------------------------------------------------- rates

def daily_rate_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Day-over-day change of the shekel value of each currency."""
    return rates.daily_rate_changes(_views(spark, raw_dir).rates)


def rate_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days on which a currency has no usable exchange rate."""
    return rates.rate_gaps(_views(spark, raw_dir).rates)


def currency_mix_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments, refunds and amounts per month and cleaned currency."""
    return rates.currency_mix_by_month(_views(spark, raw_dir).payments)


def refund_rate_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments, refunds, refund share and refunded amount per route and payment month."""
    v = _views(spark, raw_dir)
    return quality.refund_rate_by_route(v.payments, v.bookings_detail)


def rate_source_disagreement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days a currency was published more than once with differing values, with the spread."""
    return rates.rate_source_disagreement(_views(spark, raw_dir).rates)


def payment_method_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments per month and transaction type with each type's share of the month."""
    return rates.payment_method_mix(_views(spark, raw_dir).payments)


def route_load_factor_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly seats offered, passengers booked and load factor per route."""
    v = _views(spark, raw_dir)
    return flights.route_load_factor_trend(v.raw.flights, v.bookings)


def stale_status_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights past their scheduled departure whose latest status is neither DEPARTED nor CANCELLED."""
    v = _views(spark, raw_dir)
    return flights.stale_status_flights(v.scheduled_departure, v.updates)


# ------------------------------------------------------------------------------------------- quality

def flight_key_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per feed, rows whose flight key matches no scheduled flight."""
    v = _views(spark, raw_dir)
    feeds = {"bookings": v.bookings, "check_ins": v.check_ins, "updates": v.updates, "flights": v.flights}
    return quality.flight_key_orphans(v.schedule, feeds)


def bookings_without_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Booking numbers with no payment at all, with their row count and price total."""
    v = _views(spark, raw_dir)
    return quality.bookings_without_payment(v.bookings, v.payments)


def payments_without_booking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments whose booking number matches no cleaned booking."""
    v = _views(spark, raw_dir)
    return quality.payments_without_booking(v.payments, v.bookings)


def check_ins_without_booking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check-ins whose booking number matches no cleaned booking."""
    v = _views(spark, raw_dir)
    return quality.check_ins_without_booking(v.check_ins, v.bookings)


def foreign_bookings_missing_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Foreign-currency bookings whose booking day has no usable rate, per currency and problem."""
    v = _views(spark, raw_dir)
    return quality.foreign_bookings_missing_rate(v.bookings, v.rates)


def booking_id_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Booking numbers sent more than once, with how many versions and prices the copies hold."""
    return quality.booking_id_conflicts(_views(spark, raw_dir).bookings)


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Amount paid per booking against its latest booked price, with a status."""
    v = _views(spark, raw_dir)
    return quality.payment_reconciliation(v.bookings, v.payments)


def latest_check_in_per_booking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The latest check-in of each integer booking number, with its check-in count."""
    return quality.latest_check_in_per_booking(_views(spark, raw_dir).check_ins)


def deduplicate_bookings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The latest version of each booking, cleaned as silver bookings."""
    v = _views(spark, raw_dir)
    return quality.deduplicate_bookings(v.raw.bookings, v.payments)


def booking_price_corrections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings delivered again with another price: old price, new price and the days between."""
    raw = RawFeeds(spark, raw_dir)
    return quality.booking_price_corrections(raw.bookings.unionByName(raw.table("raw_booking_resends")))


def refunds_due(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Money still owed to customers whose flight was cancelled, per booking and currency."""
    v = _views(spark, raw_dir)
    return disruptions.refunds_due(quality.deduplicate_bookings(v.raw.bookings, v.payments), v.payments, v.updates)


def rebooking_options(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The next flight with enough free seats for every booking on a cancelled flight."""
    v = _views(spark, raw_dir)
    load = flights.flight_load_factor(v.raw.flights, v.bookings)
    return disruptions.rebooking_options(quality.deduplicate_bookings(v.raw.bookings, v.payments), v.schedule, load, v.updates)


def stranded_passengers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Passengers of cancelled flights for whom no later flight has a seat left, per airport and day."""
    v = _views(spark, raw_dir)
    load = flights.flight_load_factor(v.raw.flights, v.bookings)
    return disruptions.stranded_passengers(quality.deduplicate_bookings(v.raw.bookings, v.payments), v.schedule, load, v.updates)


def reroute_cancelled_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The earliest arrival with partner airlines for every cancelled flight, with changes of planes."""
    v = _views(spark, raw_dir)
    return disruptions.reroute_cancelled_flights(v.schedule, v.updates, v.raw.table("raw_partner_flights"))


def raw_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total and dropped rows per raw feed under the silver required-field rules."""
    raw = RawFeeds(spark, raw_dir)
    names = [
        "raw_flight_booking", "raw_payments", "raw_coin_change", "raw_flight_schedule", "raw_flights",
        "raw_check_in", "raw_updates",
    ]
    return quality.raw_quality_report({n: raw.table(n) for n in names})


def scan_bronze_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts per batch of the two batch-partitioned feeds."""
    raw = RawFeeds(spark, raw_dir)
    return quality.scan_bronze_batches(raw.bookings, raw.payments)


def late_arrivals_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How late each feed's kept rows land after the event they record."""
    raw = RawFeeds(spark, raw_dir)
    return quality.late_arrivals_report(raw.bookings, raw.check_ins, raw.updates)


# ------------------------------------------------------------------------------------------ streaming

def _topic_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stream_parquet(spark, RawFeeds(spark, raw_dir).path("topic_messages"))


def _land(spark: SparkSession, raw_dir: str, root: str) -> None:
    for q in landing.land_topics(_topic_source(spark, raw_dir), f"{root}/landed", f"{root}/refused", f"{root}/_checkpoints"):
        q.awaitTermination()


def land_topic_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the tracked topics as Parquet (one folder per topic) and return the landed rows."""
    root = new_run_dir(spark, "landing")
    _land(spark, raw_dir, root)
    return spark.read.parquet(f"{root}/landed").select("topic", "partition", "offset", "payload_json")


def stream_reject_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Messages the landing job refused, per topic and reason."""
    root = new_run_dir(spark, "landing")
    _land(spark, raw_dir, root)
    return spark.read.parquet(f"{root}/refused").groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def _silver_topic_job(spark: SparkSession, raw_dir: str, topic: str, label: str) -> DataFrame:
    root = new_run_dir(spark, label)
    rows = state.silver_from_topic(_topic_source(spark, raw_dir), topic)
    state.append_stream(rows, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/table")


def stream_silver_check_in(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Continuously append silver check-ins built from the check-in topic."""
    return _silver_topic_job(spark, raw_dir, landing.CHECK_IN_TOPIC, "stream-silver-check-in")


def stream_silver_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Continuously append silver updates built from the status-update topic."""
    return _silver_topic_job(spark, raw_dir, landing.UPDATES_TOPIC, "stream-silver-updates")


def streaming_checkin_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running check-in counts per flight from the landed check-in files read as a stream."""
    root = new_run_dir(spark, "checkin-counts")
    source = silver.silver_check_in(stream_parquet(spark, RawFeeds(spark, raw_dir).path("raw_check_in")))
    keys = ["flight_id", "booking_id"]
    state.upsert_state_stream(state.checkin_pair_state(source), keys, f"{root}/state", f"{root}/_checkpoint").awaitTermination()
    return state.checkin_counts(state.latest_state(spark, f"{root}/state", keys))


def streaming_latest_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each flight's latest status, maintained from the landed update files read as a stream."""
    root = new_run_dir(spark, "latest-status")
    source = silver.silver_updates(stream_parquet(spark, RawFeeds(spark, raw_dir).path("raw_updates")))
    state.upsert_state_stream(state.latest_status_state(source), ["flight_id"], f"{root}/state", f"{root}/_checkpoint").awaitTermination()
    return state.latest_status_table(state.latest_state(spark, f"{root}/state", ["flight_id"]))


# ---------------------------------------------------------------------------------------------- models

def checkin_propensity_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check-in probability of bookings on flights departing after the latest booking time, from a
    model trained on departed flights."""
    v = _views(spark, raw_dir)
    features = models.checkin_features(_priced(v), v.scheduled_departure, v.check_ins)
    as_of = v.bookings.select(F.max("booking_date")).scalar()
    return models.checkin_propensity(features, as_of)


def delay_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Probability of a delay over 15 minutes for flights departing after the latest status update."""
    v = _views(spark, raw_dir)
    delays = flights.flight_delay_minutes(v.scheduled_departure, v.updates)
    features = models.delay_features(v.schedule, delays)
    as_of = v.updates.select(F.max("update_time")).scalar()
    return models.delay_risk(features, as_of)


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly passengers booked per route for the eight weeks after the latest booking week."""
    v = _views(spark, raw_dir)
    weekly = models.weekly_passengers(v.bookings_detail)
    last_week = weekly.select(F.max("week")).scalar()
    return models.demand_forecast(weekly, last_week)
