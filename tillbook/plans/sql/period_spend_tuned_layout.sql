-- The layout must not change the answer.
${customer_period_spend}
