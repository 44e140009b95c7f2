"""Frame-to-frame operators: staging, analyses, measures and checks."""
