"""Explicit table schemas. No reader uses schema inference."""

USER_COLUMNS = (
    "user_id",
    "signup_date",
    "country",
    "device",
    "acquisition_channel",
    "age_group",
    "experiment_group",
    "plan",
)

USERS = (
    "user_id string, signup_date date, country string, device string, "
    "acquisition_channel string, age_group string, experiment_group string, plan string"
)
CSV_EVENTS = (
    "event_id string, user_id string, event_ts timestamp_ntz, event_name string, "
    "session_id string, platform string, feature string, experiment_group string"
)
EVENTS = (
    f"ingest_seq bigint, {CSV_EVENTS}, properties string, received_at timestamp_ntz"
)
USER_REVISIONS = f"revision_id bigint, {USERS}, exported_at timestamp_ntz"
EXPORT_LINES = "line_id bigint, file_name string, line_text string"
EVENT_KINDS = "event_name string, area string, prerequisite string"
FUNNEL_STEPS = "funnel_name string, step_no int, event_name string"
ROADMAP_IDEAS = (
    "idea_id bigint, title string, reach_event string, reach_share double, "
    "impact double, confidence double, effort double"
)
ACQUISITION_SPEND = (
    "spend_id bigint, acquisition_channel string, spend_month date, amount_cents bigint"
)

ARRIVALS = "received_at timestamp_ntz"
DAILY_KEY = ("user_id", "activity_date")
DAILY_ACTIVITY = "user_id string, activity_date date, n_events bigint, n_sessions bigint, ai_events bigint"
USER_FEATURES = (
    f"{USERS}, activated boolean, ai_adopter boolean, subscribed boolean, "
    "ai_query_count bigint, ai_rating_count bigint"
)
