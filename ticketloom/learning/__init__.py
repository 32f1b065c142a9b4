"""Models trained on historical tickets and orders to reduce the need for LLM calls and manual review.

Each model is trained on data available before a cutoff date and scores later data, so its metrics reflect
out-of-time performance. The labels of the scored rows are used only for evaluation.
"""
