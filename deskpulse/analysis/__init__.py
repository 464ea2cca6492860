"""Analyses that supplement the dashboard: conversation flow, agents, customers, topics and history."""
