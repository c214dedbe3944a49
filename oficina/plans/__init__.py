"""The jobs: reports, warehouse load, marts, rules, data quality and maintenance."""
