"""Every job with reference SQL returns the same bag of rows as DuckDB."""

import pytest

from cardwarden.plans import fraud as J
from cardwarden.plans import intake as I
from tests.conftest import duck, duck_rows, folder, spark_rows

CASES = [
    (J.expired_passport_hits, J.EXPIRED_PASSPORT_SQL),
    (J.blacklisted_passport_hits, J.BLACKLISTED_PASSPORT_SQL),
    (J.invalid_contract_hits, J.INVALID_CONTRACT_SQL),
    (J.city_hop_hits, J.CITY_HOP_SQL),
    (J.city_hop_elapsed_hits, J.CITY_HOP_ELAPSED_SQL),
    (J.city_hop_all_hits, J.CITY_HOP_ALL_SQL),
    (J.amount_guessing_hits, J.AMOUNT_GUESSING_SQL),
    (J.amount_guessing_elapsed_hits, J.AMOUNT_GUESSING_ELAPSED_SQL),
    (J.all_fraud_hits, J.FRAUD_HITS_SQL),
    (J.transactions_with_owner, J.ENRICH_WITH_OWNER_SQL),
    (J.transactions_with_terminal, J.ENRICH_WITH_TERMINAL_SQL),
    (J.next_event_per_passport, J.NEXT_EVENT_SQL),
    (J.previous_events_per_card, J.PREVIOUS_EVENTS_SQL),
    (J.fraud_summary_by_rule_day, J.SUMMARY_BY_RULE_DAY_SQL),
    (J.multi_rule_clients, J.MULTI_RULE_CLIENTS_SQL),
    (J.unmatched_terminal_transactions, J.UNMATCHED_TERMINAL_SQL),
    (I.route_feed_files, I.ROUTE_FEED_FILES_SQL),
    (I.stage_latest_files, I.STAGE_LATEST_FILES_SQL),
    (I.read_transactions_csv, I.READ_TRANSACTIONS_SQL),
    (I.read_terminals_xlsx, I.READ_TERMINALS_SQL),
    (I.read_blacklist_xlsx, I.READ_BLACKLIST_SQL),
    (I.check_domain, I.CHECK_DOMAIN_SQL),
    (I.check_types, I.CHECK_TYPES_SQL),
    (I.check_references, I.CHECK_REFERENCES_SQL),
    (I.check_unique, I.CHECK_UNIQUE_SQL),
    (I.relisted_passports, I.RELISTED_PASSPORTS_SQL),
    (I.shared_passports, I.SHARED_PASSPORTS_SQL),
    (I.late_transactions, I.LATE_TRANSACTIONS_SQL),
    (I.redelivered_transactions, I.REDELIVERED_TRANSACTIONS_SQL),
    (I.quarantine_bad_rows, I.QUARANTINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    d = folder(scale)
    df = job(spark, d)
    assert spark_rows(df) == duck_rows(duck(d), sql, df.columns)
