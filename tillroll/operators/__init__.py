"""DataFrame operators: cleaning rules, catalog lookups, profiles, gates, KPIs and reports."""
