"""Multi-step jobs that write data: cleaning, warehouse loads and incremental merges."""
