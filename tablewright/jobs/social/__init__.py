"""Jobs that analyze friendships and likes in the student social graph."""
