"""Daily turnover and balance marts, the monthly Form 101, and supporting analytical reports."""
