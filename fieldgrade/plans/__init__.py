"""End-to-end pipelines that compose the operators in the required order."""
