"""Default and fraud models, with score explanations, monitoring and credit decisioning."""
