"""Jobs that orchestrate sources, operators and audits and write their results."""
