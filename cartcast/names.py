"""Column names and constant labels shared across the library."""

CLIENT = "client_id"
DAY = "day_of_data_capture"
SESSION = "session_id"
MINUTE = "date_hour_minute"

SESSION_KEY = (CLIENT, DAY, SESSION)
# Sort key for a client's sessions. Session ids are prefixed with the start time.
SESSION_ORDER = (SESSION, DAY)

# Placeholder client id shared by all visitors without a valid id.
UNKNOWN_CLIENT = "UNKNOWN"
# Placeholder that reports use for a missing dimension value.
NOT_SET = "(not set)"
WITH_SEARCH = "Visits With Site Search"
WITHOUT_SEARCH = "Visits Without Site Search"

# The six predicted stages, in the order of the network's outputs.
STAGES = (
    "all_visits",
    "product_view",
    "add_to_cart",
    "checkout_with_add_to_cart",
    "checkout_without_add_to_cart",
    "transaction",
)
# Funnel stages from add-to-cart onwards.
CART_STAGES = STAGES[2:]
