"""Models trained on each form's current interviews with consenting respondents."""
