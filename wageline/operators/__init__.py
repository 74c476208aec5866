"""Table-to-table jobs: cleaning, warehouse load, audits, quantiles and ranking."""
