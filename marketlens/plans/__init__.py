"""The analytics jobs: hotel reports, customer features and profiling,
segmentation, look-alike scoring and pricing. Each function takes input
DataFrames and returns a DataFrame plan; nothing runs until an action."""
