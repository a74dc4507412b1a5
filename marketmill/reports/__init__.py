"""The three standard reports and the two window function reports."""
