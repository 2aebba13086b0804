"""Building blocks for iterative Spark plans: materialized results, safe joins and fixpoint loops."""
