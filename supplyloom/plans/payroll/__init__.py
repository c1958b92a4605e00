"""Payslips and labour cost."""
