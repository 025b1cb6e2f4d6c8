"""Table operators: numbering, sampling, exact selection, cleaning, per-key lookups and
their skew-aware joins, per-group pandas functions, stage chaining, sweeps, matrices."""
