"""Text and tabular classifiers. Training data stays on the executors; only weights are collected to the driver."""
