"""Code values from the source ERP system. Comparisons are case- and whitespace-sensitive."""

# Product types that can be manufactured (excludes services).
GOODS_TYPES = ("product", "consu")

# Sales order states.
CONFIRMED_SALE = "sale"
WON_SALE_STATES = ("sale", "done")

# Manufacturing order states.
DRAFT = "draft"
UNSTARTED_ORDER_STATES = ("draft", "confirmed")
RELEASED_ORDER_STATES = ("confirmed", "progress")
UNFINISHED_ORDER_STATES = ("draft", "confirmed", "progress")
OPEN_ORDER_STATES = ("draft", "confirmed", "progress", "to_close")

# Work order states.
PENDING = "pending"
READY = "ready"
UNSTARTED_STEP_STATES = ("pending", "waiting", "ready")
OPEN_STEP_STATES = ("pending", "waiting", "ready", "progress")

# States shared by manufacturing orders and work orders.
IN_PROGRESS = "progress"
DONE = "done"
CANCELLED = "cancel"

# Reference values a planner can assign to a manufacturing order.
REFERENCES = ("a", "b", "c")

# Booking types. Both block a work center.
WORK = "other"
DOWNTIME = "leave"

# A work center is eligible as a sewing team if its name contains this substring.
SEWING_TEAM_KEYWORD = "Sewing"
