-- uses: judged_messages
SELECT *, upper(trim(sigla_uf, ' ')) AS state FROM judged_messages
WHERE message_id IS NOT NULL AND rejection_reason IS NULL
