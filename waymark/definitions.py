"""Domain constants and business assumptions shared by all analyses."""

# Tracking plan event names used in metric definitions.
SIGNUP = "signup"
APP_OPENED = "app_opened"
ONBOARDING_STARTED = "onboarding_started"
ONBOARDING_COMPLETED = "onboarding_completed"
PROJECT_CREATED = "project_created"
DOCUMENT_UPLOADED = "document_uploaded"
ASSISTANT_OPENED = "ai_assistant_opened"
QUERY_SUBMITTED = "ai_query_submitted"
RESPONSE_RECEIVED = "ai_response_received"
RESPONSE_RATED = "ai_response_rated"
OUTPUT_SAVED = "output_saved"
COLLABORATION_INVITED = "collaboration_invited"
SUBSCRIPTION_STARTED = "subscription_started"
SUBSCRIPTION_CANCELLED = "subscription_cancelled"

# Activation funnel stages, in order.
FUNNEL_STAGES = (
    SIGNUP,
    ONBOARDING_STARTED,
    ONBOARDING_COMPLETED,
    PROJECT_CREATED,
    ASSISTANT_OPENED,
    OUTPUT_SAVED,
)

# Onboarding experiment arms, as stored in the users table.
CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)

# User attributes known at signup. The plan is an outcome, so experiments are never segmented by it.
TRAIT_SEGMENTS = ("device", "acquisition_channel", "country")
ALL_SEGMENTS = ("experiment_group", *TRAIT_SEGMENTS)
SIGNUP_TRAITS = (*TRAIT_SEGMENTS, "age_group")

# Valid event date range. It also bounds daily and monthly data to 3,653 days and 120 months.
MIN_EVENT_DATE = "2020-01-01"
MAX_EVENT_DATE_EXCLUSIVE = "2030-01-01"

# Assumed unit economics, in US dollars.
COST_PER_QUERY_USD = 0.012
MONTHLY_PRICE_USD = 29.0

# Statistical thresholds for experiment readouts.
SIGNIFICANCE_LEVEL = 0.05
Z_95 = 1.96
MIN_ARM_SIZE = 30
