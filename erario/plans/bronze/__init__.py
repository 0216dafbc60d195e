"""Bronze layer: raw downloads stored unchanged in one immutable snapshot per run."""
