"""Default business parameters. Every job accepts overrides."""

from datetime import datetime

# Observation window: the cutoff timestamp and the lookback period in days.
CUTOFF = datetime(2025, 7, 15)
WINDOW_DAYS = 14

# Cost per call, value of a retained member, and the cost scenarios compared by the sizing job.
COST_PER_CALL = 5
MEMBER_VALUE = 100
COST_SCENARIOS = (0, 1, 5, 10, 20)

# Tuned decision threshold for the production churn model.
TUNED_THRESHOLD = 0.4096

SEED = 42
