"""Jobs that validate entire tables against declared or proposed constraints."""
