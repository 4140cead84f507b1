"""Jobs for the alerts sent to vendors about unusual sales."""
