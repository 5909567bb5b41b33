"""Composed jobs (cleaning, the gated fact, publishing) and the named queries."""
