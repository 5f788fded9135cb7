"""The click reports and the batch plans built from them."""
