"""Trip jobs: staging, the star schema and marts, analytical queries, loads and reports."""
