"""Multi-step jobs that move data between stores, and the daily pipeline that orchestrates them."""
