"""Language model inference: prompts, batch inference backends for DataFrames, and clients."""
