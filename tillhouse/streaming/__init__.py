"""Order stream processing: raw messages, typed events, revenue windows, live tables and table maintenance."""
