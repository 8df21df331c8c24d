"""Models trained on the viewing and retail data.

A training job writes its model, output and holdout `metrics` to a table store. The matching `score_*`
job applies a stored model to current data without retraining.
"""

METRICS = "metrics"
